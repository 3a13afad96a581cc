"""Content categories, their app code mappings and their priority order."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Category:
    """A content category with its published label, profile column name and app codes."""

    label: str
    column: str
    codes: tuple[str, ...]


@dataclass(frozen=True)
class Taxonomy:
    """A mapping of app codes to categories.

    ``categories`` defines the profile column order and breaks ties for the most-watched label.
    ``taste_order`` lists the same columns in priority order for the taste label. ``fallback``
    is the label used when no category matches.
    """

    categories: tuple[Category, ...]
    taste_order: tuple[str, ...]
    fallback: str = "Error"

    def __post_init__(self) -> None:
        if len(self.categories) < 2:
            raise ValueError("a taxonomy needs at least two categories")
        for kind, values in (
            ("column", self.columns),
            ("label", self.all_labels),
            ("app code", self.codes),
        ):
            if len(set(values)) != len(values):
                raise ValueError(f"every {kind} may occur only once in a taxonomy")
        if sorted(self.taste_order) != sorted(self.columns):
            raise ValueError("taste_order must name each category's column once")

    @property
    def columns(self) -> list[str]:
        return [category.column for category in self.categories]

    @property
    def labels(self) -> list[str]:
        return [category.label for category in self.categories]

    @property
    def all_labels(self) -> list[str]:
        return [*self.labels, self.fallback]

    @property
    def codes(self) -> list[str]:
        return [code for category in self.categories for code in category.codes]

    @property
    def measures(self) -> list[str]:
        """The profile columns that are additive across files, days and runs."""
        return [*self.columns, "total_devices"]

    @property
    def by_taste(self) -> list[Category]:
        return sorted(
            self.categories,
            key=lambda category: self.taste_order.index(category.column),
        )


# The service's published category labels and the app codes reported by its set-top boxes (case-sensitive).
STANDARD = Taxonomy(
    categories=(
        Category("Truyền Hình", "tv", ("CHANNEL", "DSHD", "KPLUS", "KPlus")),
        Category(
            "Phim Truyện",
            "movies",
            ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"),
        ),
        Category("Giải Trí", "entertainment", ("RELAX",)),
        Category("Thiếu Nhi", "kids", ("CHILD",)),
        Category("Thể Thao", "sport", ("SPORT",)),
    ),
    taste_order=("entertainment", "kids", "sport", "tv", "movies"),
)

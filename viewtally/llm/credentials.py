"""Secret scanning that correlates the components of a credential, using only Spark SQL functions.

Some strings can be identified as secrets by format alone. Others, such as a user name, a short password
or a random token, are too common to report on their own. These weak matches are reported only if a match
with a complementary role is nearby in the same scope: a paragraph, or a section of a config file.

A URL is also linked to a secret it contains, if that secret is labelled as a login or a parameter. No other
overlapping matches are linked, so a string that matches as both a name and a token cannot confirm itself.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_rows,
    select_keyed_texts,
    split_by_key_bitmap,
    sanitize_text,
)
from viewtally.workspace import ScratchSpace, materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BREAK = "break"


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule. Matches are leftmost and non-overlapping; invalid ones are filtered out afterwards.

    Every match contains one of the ``hints``, which act as a cheap prefilter for the regex. A ``labelled``
    rule identifies its matches by key name or position rather than by format alone.
    """

    kind: str
    role: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    weak: bool = True
    labelled: bool = True
    valid: Callable[[Column], Column] = lambda match: F.lit(True)

    def occurs_in(self, text: Column) -> Column:
        return reduce(operator.or_, map(text.contains, self.hints)) & text.rlike(
            self.pattern
        )


_IS = r"""["']?\x20*[:=]\x20*["']?"""
_SIGNS = (":", "=")
_ASSIGNMENT_PATTERN = (
    rf"(?i)(password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)"
)
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_LOGIN_PATTERN = r"""[^\s"'<>/?#:@]*+:[^\s"'<>/?#@]++"""
_PASSWORD_KEY_PATTERN = "pass(?:word|wd|phrase)?|pwd|secret"
_IDENTIFIER_KEY_PATTERN = r"user(?:_?name|_?id)?|uid|login|client_?id|app_?id|account_?(?:id|sid|name)|access_?key(?:_?id)?"
_SCHEME_PATTERN = r"jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s3a?|s?ftp|ssh|smtps?|ldaps?"
_ENDPOINT_PATTERN = rf"[a-z]++://{_LOGIN_PATTERN}@|(?:{_SCHEME_PATTERN})://|https?://api[.-]|(?:host(?:name)?|server|endpoint){_IS}"


def _is_long_assignment(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8


CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        _ASSIGNMENT_PATTERN,
        _SIGNS,
        weak=False,
        valid=_is_long_assignment,
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", ("AKIA",), weak=False),
    CredentialRule("hex", SECRET, "[0-9a-f]{32,}", weak=False, labelled=False),
    CredentialRule(
        "password",
        SECRET,
        rf"""(?i)(?<![a-z])(?:{_PASSWORD_KEY_PATTERN}){_IS}[^\s"',;\[]{{4,}}""",
        _SIGNS,
    ),
    CredentialRule("login", SECRET, rf"(?<=://){_LOGIN_PATTERN}(?=@)", ("://",)),
    CredentialRule(
        "parameter",
        SECRET,
        r"""(?i)(?<=[?&])(?:key|auth|sig|signature)=[^\s"'<>&#]{8,}""",
        ("=",),
    ),
    CredentialRule(
        "opaque",
        SECRET,
        rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{20}})(?={_TOKEN_CHAR_PATTERN}*?[0-9]){_TOKEN_CHAR_PATTERN}++={{0,2}}",
        labelled=False,
        valid=lambda match: match.rlike("[a-z]") & match.rlike("[A-Z]"),
    ),
    CredentialRule(
        "identifier",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{_IDENTIFIER_KEY_PATTERN}){_IS}[A-Za-z0-9@+/_.-]{{3,}}",
        _SIGNS,
    ),
    CredentialRule(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?<![a-z])(?:{_ENDPOINT_PATTERN})[^\s"'<>,;]+""",
        _SIGNS,
    ),
    CredentialRule(
        "break", BREAK, r"\n(?=[\x20\t\r]*(?:\n|---|\[[^\[\]\n]+\][\x20\t\r]*\n))"
    ),
)

BASE_KINDS = tuple(rule.kind for rule in CREDENTIAL_RULES if not rule.weak)


def _may_contain_secret(text: Column) -> Column:
    """Check whether a text may have a reportable span: a strong match, or a secret that weak matches can link to."""
    return reduce(
        operator.or_,
        (
            rule.occurs_in(text)
            for rule in CREDENTIAL_RULES
            if rule.role == SECRET or not rule.weak
        ),
    )


def _steps(rank: int, rule: CredentialRule) -> Column:
    """Return one struct per match with its length and its end offset from the previous match's end, in code points and bytes."""
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
    gaps = F.split("text", rule.pattern)

    def build_match_struct(match: Column, gap: Column) -> Column:
        fields = {
            "chars": F.length(match),
            "bytes": F.octet_length(match),
            "char_step": F.length(gap) + F.length(match),
            "byte_step": F.octet_length(gap) + F.octet_length(match),
            "valid": rule.valid(match),
            "is_url": match.contains("://") & F.lit(rule.role == ENDPOINT),
            "rank": F.lit(rank),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # There is one more gap than there are matches, so zip_with pads the final match with null.
    return F.when(
        rule.occurs_in(F.col("text")), F.zip_with(matches, gaps, build_match_struct)
    )


def _find_rule_matches(docs: DataFrame) -> DataFrame:
    """Return every valid match with its position and scope, excluding weak matches contained in a strong one."""
    match_structs = F.flatten(
        F.array_compact(
            F.array(*(_steps(rank, rule) for rank, rule in enumerate(CREDENTIAL_RULES)))
        )
    )
    raw_matches = (
        select_keyed_texts(docs.filter(_may_contain_secret(sanitize_text())))
        .select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            F.posexplode(match_structs).alias("number", "step"),
        )
        .select("doc_id", *DOC_KEY_COLUMNS, "number", "step.*")
        .filter(F.col("chars").isNotNull())
        .distinct()
    )
    rule_window = Window.partitionBy(*DOC_KEY_COLUMNS, "rank").orderBy("number")
    rule_metadata = F.array(
        *(
            F.struct(*map(F.lit, (rule.kind, rule.role, rule.weak, rule.labelled)))
            for rule in CREDENTIAL_RULES
        )
    )
    rule_metadata = rule_metadata.cast(
        "array<struct<kind: string, role: string, weak: boolean, labelled: boolean>>"
    )
    matches = (
        raw_matches.repartition(*DOC_KEY_COLUMNS)
        .withColumns(
            {
                "end": F.sum("char_step").over(rule_window),
                "byte_end": F.sum("byte_step").over(rule_window),
            }
        )
        .filter("valid")
        .withColumn("part", rule_metadata[F.col("rank")])
        .withColumns(
            {"start": F.expr("end - chars"), "byte_start": F.expr("byte_end - bytes")}
        )
        .select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "rank",
            "part.*",
            "is_url",
            "start",
            "end",
            "byte_start",
            "byte_end",
        )
    )
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "rank")
    scope = F.count_if(F.col("role") == BREAK).over(doc_window)
    max_strong_end = F.max(F.when(~F.col("weak"), F.col("end")).otherwise(0)).over(
        doc_window
    )
    return (
        matches.withColumns({"scope": scope, "strong_until": max_strong_end})
        .filter(
            (F.col("role") != BREAK)
            & (~F.col("weak") | (F.col("end") > F.col("strong_until")))
        )
        .drop("strong_until")
    )


def _link_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """For each match, collect the kinds of complementary matches within ``reach`` characters, using a binned range join.

    Each bin is ``reach`` characters wide, which bounds the number of matches per bin for any input.
    """

    def explode_bins(margin: int) -> Column:
        return F.explode(
            F.expr(
                f"sequence((start - {margin}) div {reach}, (end + {margin}) div {reach})"
            )
        ).alias("bin")

    def url_contains(outer: Column, inner: Column) -> Column:
        return (
            outer.is_url
            & inner.labelled
            & (outer.start < inner.start)
            & (inner.start < outer.end)
        )

    match_struct = F.struct("kind", "role", "labelled", "is_url", "start", "end")
    this = F.col("this")
    other = F.col("other")
    left_df = matches.select(
        *DOC_KEY_COLUMNS,
        "scope",
        "rank",
        "start",
        match_struct.alias("this"),
        explode_bins(reach),
    )
    right_df = matches.select(
        *DOC_KEY_COLUMNS, "scope", match_struct.alias("other"), explode_bins(0)
    )
    is_complementary = (this.role == SECRET) != (other.role == SECRET)
    is_near = F.greatest(other.start - this.end, this.start - other.end).between(
        0, reach
    )
    return (
        left_df.join(right_df, [*DOC_KEY_COLUMNS, "scope", "bin"])
        .filter(
            is_complementary
            & (is_near | url_contains(this, other) | url_contains(other, this))
        )
        .groupBy(*DOC_KEY_COLUMNS, "rank", "start")
        .agg(F.sort_array(F.collect_set("other.kind")).alias("linked_to"))
    )


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return one row per detected span, with ``kind``, ``role``, ``start``, ``end`` and the kinds it is ``linked_to``.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap, and
    ``rank`` breaks ties between spans with the same start. Null and empty texts produce no spans, and spans
    from duplicate rows are deduplicated. Texts are scanned in full regardless of length. Only offsets are shuffled, never texts.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    with ScratchSpace(docs.sparkSession) as scratch:
        matches = scratch.save(_find_rule_matches(docs))
        linked_matches = matches.drop("labelled", "is_url").join(
            _link_nearby_matches(matches, reach),
            [*DOC_KEY_COLUMNS, "rank", "start"],
            "left",
        )
        return materialize(
            linked_matches.filter(~F.col("weak") | F.col("linked_to").isNotNull())
        )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", reach: int = 200
) -> DataFrame:
    """Return all rows of ``docs``, with each group of overlapping spans in ``text`` replaced by ``marker``.

    If an ``n_chars`` column exists, it is recomputed for redacted texts. Rows without secrets, including
    those with a null text, are unchanged, and almost all of them skip the shuffle. Each text is
    rebuilt in a single pass regardless of length.
    """
    preceding_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("byte_start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = find_secrets(docs, reach)
    retained_ranges = (
        spans.withColumn(
            "kept_from", F.coalesce(F.max("byte_end").over(preceding_window), F.lit(0))
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.expr(
                        "if(kept_from <= byte_start, struct(kept_from, byte_start), NULL)"
                    )
                )
            ),
            F.max("byte_end"),
        )
        .toDF(*DOC_KEY_COLUMNS, "gaps", "tail_from")
    )

    def redact_text(text_bytes: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            return F.substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        segments = F.transform(
            "gaps", lambda gap: decode_range(gap["kept_from"], gap["byte_start"])
        )
        return F.array_join(
            F.array_append(
                segments, decode_range(F.col("tail_from"), F.length(text_bytes))
            ),
            marker,
        )

    # Bind the bytes to a lambda variable so they are read once per row instead of once per span.
    redacted_text = F.transform(
        F.array(sanitize_text("row.text").cast("binary")), redact_text
    )[0]
    redacted_row = F.col("row").withField("text", redacted_text)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    clean_df, candidate_df = split_by_key_bitmap(select_keyed_rows(docs), spans)
    redacted_df = candidate_df.join(
        retained_ranges, list(DOC_KEY_COLUMNS), "left"
    ).select(
        F.when(F.col("gaps").isNull(), F.col("row"))
        .otherwise(redacted_row)
        .alias("row")
    )
    return clean_df.select("row.*").union(redacted_df.select("row.*"))

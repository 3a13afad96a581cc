"""Generate synthetic training examples for the PII model, for users without annotated data.

Short phrases contain either fake PII or hard negatives that resemble it: dates, amounts, codes, prose
containing "at" and "dot", source code and rows of numbers. No value is taken from a real person.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from viewtally.llm.pii_spans import (
    COMMON_WORDS,
    CONTEXT_KEYWORDS,
    TOP_LEVEL_DOMAINS,
    KINDS,
    Span,
    iban_mod97,
    passes_luhn,
)

# Templates are separated by |. Placeholders: # any digit, N a digit 2-9, H a hex digit, X a hex letter,
# L an uppercase letter, W a random word, C a common word, V either W or C, and T a top-level domain.
_PII_TEMPLATES = {
    "email": "W@W.T|W.W [at] W [dot] T|W(at)W(dot)T|W at W dot T|W.W AT W DOT T|W @ W.T|W##@W.W.T|W_W {at} W.T"
    "|W at W dot W dot T|W# (at) W-W (dot) T|W [at] W.W.T|W <at> W <dot> T|W dot W at W dot T|W[dot]W[at]W.W",
    "ip": "1##.#.1##.##|N#.##.#.1##|1##[.]N#[.]#[.]N#|1##.#.1##[.]N#|2HHH:HHH:HHH::HHHH|2HHH:HHH::#|fe80::#"
    "|2HHH:HHH:HH:H:HHHH:HHH:HH:HHHH|2HHH:HHHH:HHHH:0000:0000:HHHH:HHHH:HHHH|fe80::HHH:HHHH:HHHH:HHHH|fdHH:HHHH::#H",
    "card": "4### #### #### ####|5###-####-####-####|4###############|37## ###### #####|34#############"
    "|6011.####.####.####|37##-######-#####|30## ###### ####",
    "phone": "(N##) N##-####|(N##)N##-####|N##-N##-####|N##.N##.####|1-N##-N##-####|0N# #### ####|+## N## ### ###"
    "|(0N) #### ####|(0N#) #### ####|0#### ######|0N#/#######|0### #######|0N.##.##.##.##|0N##-###-####",
    "national_id": "1##-N#-N###|4##-N#-N###|0N#-0N-N###|N1#-N#-###N",
    "iban": "LL00 #### #### #### #### ##|LL00#######################|LL00 LLLL #### #### #### ##|LL00LLLL##########"
    "|LL00 #### #### #### #### ####|LL00 #### #### ####",
}
# Templates that count as PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": "W at W dot W",
    "card": "################|#### #### #### ####|4############",
    "phone": "N#########|N##-####|0# ## ## ## ##|N## ### ####|N## ## ## ##|N## ### ###|0### ### ###|0#########",
    "national_id": "3##N#N###|5## N# N###",
}
# Hard negatives: templates that are never PII, regardless of the preceding context.
_NON_PII_TEMPLATES = {
    "dates": "20##-0#-1#|1#.0#.20##|1#/0#/19##|0#-2#-20##|19##-20##|1#:3#:2#|20##/0#/2# 1#:3#|20##0#1#|19## 19## 20##"
    "|0#-0#-20## 1#|0#.1#.19## ##|0#.0#.2# 0#.3#|0N00-1#00|0N.30-1#.30",
    "amounts": "N ### ###|N#.###.###|### ### ### ###|#.####|#.#######|N#.######|W@N#.##|W @ ##.##|$N#####.##"
    "|N00 000 000|0.#########|0.##########|0.00#######|#.############",
    "citations": "(19##) N##-N##|(20##) N##-####|(19##) #### ####|N#(N) ###-###|(20##)N##-####",
    "codes": "97#-#-###-#####-#|97###########|1############|####-####-####|#### #### ####|3##.N##.9##.#|W@#.##.##"
    "|HH:HH:HH:HH:HH:HH|LL## #### ####|1#.0.1####.####|10.####/#######|#####-####"
    "|LL-N##-N##-####|W-0###-######|W/N##-N##-####",
    "prose": "V at C dot C|V at C dot W|V at W dot C|V at C dot T|C at V dot V|C at W dot T|C @ W.T",
    "programs": "X::X|XXX::XXX(|XXXX::XX;|X::X(W)|W[#::#]|W[::#]|::XXXX|X#::X#|X:X:X|X::XXXX {|#:#:#|XX::X<W>"
    "|V @W.W|V @W.W.W|W @ W.W(W)",
    "rows": "## ## ## ##|## ## ## ## ## ##|N# ## ## ## ##|# ## ## ### ###|### ### ### ### ###|#.## #.## #.## #.##"
    "|#### #### #### #### ####|# # # ## ## ##|##-## ##-## ##-##|##.# ##.# ##.#",
}
_VERSION_TEMPLATES = "#.#.#.#|#.##.#.##"

# Separators between a context keyword and its value.
_CUE_CONNECTORS = (
    " ",
    " ",
    ": ",
    ": ",
    " no. ",
    " number is ",
    " #",
    " me on ",
    " is ",
    " us at ",
    "=",
    " was ",
    " number: ",
)

_PLACEHOLDER_VALUES = {
    "#": string.digits,
    "N": "23456789",
    "H": "0123456789abcdef",
    "X": "abcdef",
    "L": string.ascii_uppercase,
    "C": sorted(COMMON_WORDS),
    "T": sorted(TOP_LEVEL_DOMAINS),
}


def _random_word(chance: random.Random) -> str:
    return "".join(chance.choices(string.ascii_lowercase, k=chance.randint(2, 9)))


def _random_or_common_word(chance: random.Random) -> str:
    return chance.choice(
        [_random_word(chance), chance.choice(_PLACEHOLDER_VALUES["C"])]
    )


def _fill_template(templates: str, chance: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        generate_word = {"W": _random_word, "V": _random_or_common_word}.get(match[0])
        return (
            generate_word(chance)
            if generate_word
            else chance.choice(_PLACEHOLDER_VALUES.get(match[0], [match[0]]))
        )

    return re.sub(" AT | DOT |.", fill_placeholder, chance.choice(templates.split("|")))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_mod97(value):02}{value[4:]}"
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return value


def _generate_phrase(chance: random.Random) -> tuple[str | None, str, str | None]:
    """Return a random (PII kind, value, kind of the preceding context keyword). Either kind may be None."""
    draw, kind = chance.random(), chance.choice(KINDS)
    if draw < 0.3:
        return (
            kind,
            _with_check_digits(kind, _fill_template(_PII_TEMPLATES[kind], chance)),
            chance.choice([kind, None]),
        )
    if draw < 0.5:
        kind = chance.choice([*_AMBIGUOUS_TEMPLATES, "phone"])
        keyword_kind = chance.choice([kind, "other", None])
        return (
            kind if keyword_kind == kind else None,
            _fill_template(_AMBIGUOUS_TEMPLATES[kind], chance),
            keyword_kind,
        )
    if draw < 0.6:
        templates = chance.choice(
            [
                _VERSION_TEMPLATES,
                *(
                    _PII_TEMPLATES[pii_kind]
                    for pii_kind in ("phone", "national_id", "card")
                ),
            ]
        )
        return None, _fill_template(templates, chance), "other"
    return (
        None,
        _fill_template(chance.choice([*_NON_PII_TEMPLATES.values()]), chance),
        chance.choice([kind, "other", None]),
    )


def _words(chance: random.Random, max_words: int) -> list[str]:
    return [_random_or_common_word(chance) for _ in range(chance.randint(0, max_words))]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` short texts, each with its labelled PII spans."""
    rng = random.Random(seed)
    all_keywords = " ".join(CONTEXT_KEYWORDS.values()).split()
    for _ in range(count):
        kind, value, keyword_kind = _generate_phrase(rng)
        before, after = _words(rng, 6), _words(rng, 4)
        # Add distractors: a keyword further from the value, or after it, does not affect the label.
        if rng.random() < 0.3:
            before += [rng.choice(all_keywords), *_words(rng, 2)]
            before += [] if keyword_kind else rng.choices(_PLACEHOLDER_VALUES["C"], k=4)
        if rng.random() < 0.2:
            after.insert(0, rng.choice(all_keywords))
        text = " ".join(
            [
                *before,
                (
                    rng.choice(CONTEXT_KEYWORDS[keyword_kind].split())
                    + rng.choice(_CUE_CONNECTORS)
                    if keyword_kind
                    else ""
                ),
            ]
        )
        spans = [Span(kind, len(text), len(text) + len(value))] if kind else []
        yield " ".join(
            [text + value + rng.choice(["", "", ".", ",", "\n", ")"]), *after]
        ), spans

"""Generate training examples for an unannotated corpus by mixing synthetic PII and hard negatives into its text."""

import string
from random import Random

from touchtally.llm.pii_spans import (
    CUE_WORDS,
    TOP_LEVEL_DOMAINS,
    KINDS,
    Span,
    find_candidate_spans,
    extract_digits,
    passes_luhn,
    is_formatted_card_number,
)

# Templates for each PII kind and (under None) for hard negatives. "#" is a digit, "N" a digit from 2 to 9,
# "O" an octet (0-255), "X" a hex digit, "Y" a year, "D" a day or month, "W" a word and "T" a top-level domain.
FORMATS = {
    "email": (
        "W@W.T",
        "W.##@W#.W.T",
        "W.W@W.T",
        "W_W#@W-W.T",
        "W @ W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W[at]W[.]T",
        "W at W dot T",
        "W dot W at W dot T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "2XXX:XXX:XXXX::XXX:XXXX",
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2XXX:XXX::X",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "6### #### #### ####",
        "4###.####.####.####",
        "37## ###### #####",
        "34#############",
        "3### ###### ####",
        "4### #### #### #### ###",
        "6### #### #### #### ###",
    ),
    "phone": (
        "+1 (###) N##-####",
        "+1 N## N## ####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "+N# (0)## #######",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-8##-N##-####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/######",
        "0N#### ######",
        "00N# ## #######",
    ),
    None: (
        "Y-D-D",
        "D.D.Y",
        "D/D/Y",
        "Y-D-D D:D:D",
        "D:D:D",
        "Y-Y",
        "Y Y Y",
        "N ### ###",
        "N#.###.###",
        "N#####.##",
        "#.########",
        "978-#-###-#####-#",
        "978##########",
        "N######",
        "N#######",
        "N#########",
        "1############",
        "N###########",
        "###############",
        "################",
        "################",
        "4###############",
        "##################",
        "N####-####",
        "#.#.#.N###",
        "#.#.#.#.#",
        "N##.9##.O.7##",
        "XX:XX:XX:XX:XX:XX",
        "O O O O O O",
        "N# N# N# N# N# N# N# N#",
        "W at W.W",
        "W at W.T",
        "W@#.#.#",
    ),
}
# Templates for the non-PII numeric cells in a table row.
CELL_FORMATS = ("#", "1#", "N#", "D", "O", "O", "Y", "N##", "####", "N####", "N#####")


def _generate_value(
    kind: str | None, template: str, words: list[str], rng: Random
) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "O": lambda: str(rng.randrange(256)),
        "X": lambda: rng.choice(string.hexdigits[:16]),
        "Y": lambda: str(rng.randrange(1950, 2040)),
        "D": lambda: f"{rng.randrange(1, 29):02}",
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(TOP_LEVEL_DOMAINS),
    }
    while True:
        value = "".join(
            generators[char]() if char in generators else char for char in template
        )
        # Allow occasional Luhn failures: a grouped card number is recognisable even with a typo.
        if (
            kind != "card"
            or passes_luhn(extract_digits(value))
            or (not value.isdigit() and rng.random() < 0.02)
        ):
            return value


def _random_row_layout(kind: str | None, rng: Random) -> list[tuple[str | None, str]]:
    """Return random (kind, template) pairs for a single value, a list, or a table row with numeric cells."""
    template = rng.choice(FORMATS[kind])
    # Oversample rows for space-separated digit groups, which are the hardest to distinguish from adjacent numbers.
    is_space_separated = (
        kind and " " in template and set(template) <= set(f"{string.digits}#N ")
    )
    if rng.random() >= (
        0.7 if is_space_separated else 0.2 if kind in ("card", "phone") else 0.08
    ):
        return [(kind, template)]
    cells = [(None, cell) for cell in rng.choices(CELL_FORMATS, k=rng.randint(1, 3))]
    if not kind:
        return rng.choices(cells, k=rng.randint(4, 14))
    if is_space_separated and rng.random() < 0.25:
        first, *_, last = (
            (None, "N".ljust(len(group), "#")) for group in template.split()
        )
        return [first, (kind, template), last]
    # A record may contain a card or phone number next to the value.
    cells = cells * 3 + [
        (other_kind, rng.choice(FORMATS[other_kind]))
        for other_kind in ("card", "phone")
    ]
    before, after = (rng.choices(cells, k=rng.randint(0, 2)) for _ in range(2))
    return before + [(kind, template)] * rng.choice([1, 1, 1, 2, 3]) + after


def _render_row(
    layout: list[tuple[str | None, str]], words: list[str], rng: Random
) -> tuple[str, list[Span]]:
    """Render a row's text and spans, retrying if an accidental card number would be mislabelled as a negative."""
    while True:
        text, spans = "", []
        for kind, template in layout:
            value = _generate_value(kind, template, words, rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += f"{value} "
        unlabelled_cards = {
            span for span in find_candidate_spans(text) if span.kind == "card"
        }.difference(spans)
        if not any(
            is_formatted_card_number(text[start:end])
            for _, start, end in unlabelled_cards
        ):
            return text[:-1], spans


def make_example(prose: str, seed: int) -> tuple[str, list[Span]]:
    """Generate a text from the words of ``prose`` and a few synthetic values, and return it with its PII spans."""
    rng = Random(seed)
    tokens = [
        token
        for token in prose.split()
        if not extract_digits(token) and "@" not in token
    ] or ["text"]
    words = [token.lower()[:20] for token in tokens if token.isalpha()] or ["name"]
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*KINDS, None, None, None])
        if rng.random() < 0.8:
            text += " ".join(rng.choices(tokens, k=rng.randint(1, 6))) + rng.choice(
                "   \n"
            )
        if rng.random() < 0.35:
            text += rng.choice(CUE_WORDS[kind]) + rng.choice([" ", ": ", " no. ", ":"])
        row_text, row_spans = _render_row(_random_row_layout(kind, rng), words, rng)
        spans += [
            Span(span.kind, len(text) + span.start, len(text) + span.end)
            for span in row_spans
        ]
        text += row_text + rng.choice([" ", " ", " ", " ", ", ", ". ", "! ", "\n"])
    return text + " ".join(rng.choices(tokens, k=rng.randint(0, 3))), spans

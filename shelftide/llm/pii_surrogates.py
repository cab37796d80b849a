"""Generate PII training examples without annotated data by inserting synthetic values into corpus excerpts."""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, substr, xxhash64

from shelftide.llm.frames import text_or_empty
from shelftide.llm.pii_candidates import CUES, PREFILTER_PATTERN
from shelftide.llm.training import deterministic_uniform

EXCERPT_LENGTH = 100
EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Each placeholder in a template is replaced with one random character from its alphabet.
TEMPLATE_ALPHABETS = {
    "#": digits,
    "%": "0123456789abcdef",
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "*": ascii_letters + digits,
}

# Formats that are PII in any context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~~.~~~~@~~~~~~.com",
        "~~~~##@~~~~#.~~~~~.org",
        "~~~~~ [at] ~~~~~~ [dot] net",
        "~~~.~~~~~~(at)~~~~.de",
        "~~~~~~ at ~~~~~ dot com",
        "~~~~ @ ~~~~~~~.fr",
        "~~~[at]~~~~~~~~~(dot)~~",
        "~~~~~~~~ at ~~~~ dot ~~~~~ dot edu",
    ),
    "ip": (
        "1##.##.#.1##",
        "##[.]1##[.]##[.]#",
        "1##[.]1##[.]#[.]##",
        "2001:%%%:%%%%::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%:%%%%",
        "2a0%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "+## ## #### ####",
        "0# ## ## ## ##",
        "0### ######",
        "0##/#######",
        "0## #### ####",
        "1-###-###-####",
    ),
    "national_id": ("###-##-####",),
    "secret": ("~~_~~~~_#" + "*" * 23, "~~~_#" + "*" * 35),
}
# Formats that are PII only when preceded by a context cue of the same kind.
AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~~~.com", "~~~~~~~ at ~~~~~~.org", "~~~~ at ~~~~~~~~~.de"),
    "card": ("#" * 16, "#" * 15),
    "phone": ("#" * 10, "#" * 11, "###-####", "### ### ###"),
    "national_id": ("#" * 9, "### ## ####"),
    "secret": ("#" + "%" * 31, "%" * 39 + "#", "#" + "%" * 63),
}
# Hard negatives: dates, times, amounts, catalog numbers, paths and other values that resemble PII.
NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "20##-1#-0# 1#:3#:0#",
    "0#:4#:5#",
    "19##-20##",
    "18## - 19##",
    "#.###.###",
    "##.###.###.###",
    "# ### ###",
    "#####.##",
    "#.########",
    "978-#-###-#####-#",
    "## ## # ### ##",
    "# # # # # # # #",
    "#.#.3##.9##",
    "#" * 7,
    "#" * 8,
    "#" * 12,
    "#" * 13,
    "#" * 18,
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~/~~~~~~~~/20##/~~~~~~",
    "~~~~~~-~~~~-~~~~~~~~-##",
    "~~~~~~~~_~~~~~~~~~~_v#",
)
# Values that can follow a password or key name: user-chosen secrets (positives) and ordinary words (negatives).
PASSWORD_TEMPLATES = (
    "~~~~~~~#!",
    "^~~~~####",
    "~~~~" + "^~~~~" * 2,
    "~~~~" + "^~~~~" * 4,
    "^~$$~#~~",
    "#" + "*" * 11,
)
PLAIN_WORD_TEMPLATES = ("~~~", "~~~~~", "~~~~~~,", "~~~~~~~~.", "^~~~~", "~~~~~~~~~~~")
SECRET_NAMES = (
    "password",
    "Password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "key",
)
ASSIGNMENT_TEMPLATES = ("{}: {}", '{} = "{}"', "{}={}", "{} is {}", '"{}": "{}"')
# Templates that combine a context cue with its value.
PHRASE_TEMPLATES = (
    "{} {}",
    "{}: {}",
    '{} = "{}"',
    "{}={}",
    "{} is {}",
    "{} no. {}",
    "{} number {}",
    "{} us on {}",
)


def generate_surrogate_examples(
    docs: DataFrame, count: int = 6_000, seed: int = 0, text_col: str = "text"
) -> DataFrame:
    """Generate `count` labeled examples (`text`, `spans`), each with one synthetic PII or non-PII value.

    Values are inserted into excerpts from at most `count` documents. Excerpts that may already contain
    PII are skipped. If no excerpts remain (e.g. for an empty table), examples have no surrounding text.
    """
    text = text_or_empty(text_col)
    start = (
        deterministic_uniform(text) * greatest(length(text) - EXCERPT_LENGTH, lit(0))
    ).cast("int") + 1
    # Sample first so that each task does not send `count` excerpts to the global limit.
    sampled_docs = docs.filter(
        deterministic_uniform(lit(seed), text) * docs.count() < 2 * count
    )
    excerpts = sampled_docs.select(
        substr(text, start, lit(EXCERPT_LENGTH)).alias("excerpt")
    ).distinct()
    excerpts = excerpts.orderBy(xxhash64("excerpt"), "excerpt").limit(count).collect()
    contexts = [
        excerpt for (excerpt,) in excerpts if not re.search(PREFILTER_PATTERN, excerpt)
    ] or [""]
    random = Random(seed)
    examples = [
        _insert_surrogate(contexts[i % len(contexts)], random) for i in range(count)
    ]
    return docs.sparkSession.createDataFrame(examples, EXAMPLE_SCHEMA)


def _insert_surrogate(
    context: str, random: Random
) -> tuple[str, list[tuple[str, int, int]]]:
    kind, is_pii, value, phrase = (
        _generate_assignment if random.random() < 0.1 else _generate_formatted_value
    )(random)
    words = context.split(" ")
    insert_at = random.randint(0, len(words))
    prefix = " ".join([*words[:insert_at], ""])
    start = len(prefix) + phrase.rindex(value)
    return " ".join([prefix + phrase, *words[insert_at:]]), (
        [(kind, start, start + len(value))] if is_pii else []
    )


def _generate_formatted_value(random: Random) -> tuple[str, bool, str, str]:
    """Generate a value from a random template and return (kind, is_pii, value, phrase containing the value)."""
    unambiguous, ambiguous, non_pii = range(3)
    category = random.choice([unambiguous, ambiguous, non_pii])
    kind, templates = random.choice(
        list(
            (
                UNAMBIGUOUS_TEMPLATES
                if category == unambiguous
                else AMBIGUOUS_TEMPLATES
            ).items()
        )
    )
    is_pii = category == unambiguous or (
        category == ambiguous and random.random() < 0.4
    )
    value = phrase = _fill_template(
        random.choice(NON_PII_TEMPLATES if category == non_pii else templates), random
    )
    if (is_pii and category == ambiguous) or random.random() < 0.4:
        cues = CUES[kind if is_pii else random.choice(["reference", "digest"])]
        phrase = random.choice(PHRASE_TEMPLATES).format(random.choice(cues), value)
    return kind, is_pii, value, phrase


def _generate_assignment(random: Random) -> tuple[str, bool, str, str]:
    """Like `_generate_formatted_value`, but for secrets identifiable only by the preceding key name."""
    is_pii = random.random() < 0.5
    value = _fill_template(
        random.choice(PASSWORD_TEMPLATES if is_pii else PLAIN_WORD_TEMPLATES), random
    )
    return (
        "secret",
        is_pii,
        value,
        random.choice(ASSIGNMENT_TEMPLATES).format(random.choice(SECRET_NAMES), value),
    )


def _fill_template(template: str, random: Random) -> str:
    return "".join(
        random.choice(TEMPLATE_ALPHABETS.get(char, char)) for char in template
    )

"""A small synthetic training set to bootstrap the PII tagger until the target corpus has its own labels.

Each text is random filler with a few inserted phrases: kinds of PII that the regex patterns do not cover, and hard
negatives that only resemble PII. All names and numbers are randomly generated.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Template syntax: [kind:...] is a labelled span and (a|b) a random choice. # is a digit, ^ a hex digit, ~ a letter or
# digit, {w} a word and {W} a capitalised word. Backticks produce literal parentheses.
PII_TEMPLATES = (
    "(Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Madame|Monsieur|Señor|Señora) [name:{W} {W}]",
    "(my name is|My name is|Name:|name:|signed by|patient:) [name:{W} {W}]",
    "(||lives at |address: )[address:(#|##|###|####) {W} (Street|Road|Avenue|Lane|Drive|Boulevard)]",
    "(||call |phone: |Phone: |tel. |fax )[telephone:(`###` ###-####|###-###-####)]",
    "(call|phone:|Phone:|tel.|Tel:|mobile) [telephone:(0### ### ####|0# ## ## ## ##|###.###.####|###-####)]",
    "[mailbox:{w} (at {w} dot|AT {w} DOT|`at` {w} `dot`) (com|org|net|edu)]",
    "(||SSN |SSN: |social security number )[ssn:###-##-####]",
    '(token|secret|api_key|key|TOKEN|SECRET)( = |=|: )"[secret:('
    + "^" * 32
    + "|"
    + "^" * 40
    + "|"
    + "~" * 36
    + ')]"',
    "(password|Password|passwd|passphrase)(: |=| = )[secret:(~~~~#~~~~|{w}##|{W}####)]",
    "(Bearer|bearer) [secret:" + "~" * 32 + "]",
)
# Formats covered by the regex patterns are left unlabelled so the tagger does not override their validation.
NON_PII_TEMPLATES = (
    "(version |v|release |)(#.#|#.##|#.#.#|##.#.##)",
    "(####-##-##|####-##-##|##-##-####|##/##/####|##.##.####|##:##|##:##:##)",
    "(####|#|##|###|#####|###-###|##-##|####-####)",
    "($##.##|###,###|##%|#.###|## km|page ###|Chapter ## {W}|### {W} {W}|## {W}|`###`|`####`)",
    "(################|#### #### #### ####|####-####-####-####|##########|############|####################)",
    "(##.##.###.###|###.###.#.#|###.###.###.###|#.##.###.##)",
    "(+# `###` ###-####|+## ## #### ####|+# ### ### ####|+#-###-###-####|+###########|+# ###)",
    "({w}.##@{w}#.{w}.com|{w}@{w}.org|@{w}|https://{w}.com/{w}/###|www.{w}.net|{w}.{w})",
    '({w} = "{w}"|{w} = ##|{w}: {w}|{W}: {W}|{W}: {W} {W}|{w}_{w}|{w}##|{w}#{w}|(commit|sha) '
    + "^" * 40
    + ")",
    "(the|a|my|this|at|is|by|to|of) (name|key|token|secret|phone|call|road|street|dot|number|address|password|net)",
    "(at|is|by|my|call|lives at|signed by the|key|name|drive|dot|com) ({w}|{w} {w}|{w} at {w})",
    "(at|is|by|in|of) ({W}|{W} {W})",
    "({W} {W}|{W} {W} {W}|Copyright `c` #### {W} {W}|Licensed under CC BY-SA #.#|ISBN ###-#-##-######-#)",
)
_SYLLABLES = [
    onset + vowel
    for onset in ["", *"bdfghlmnrst", "th", "sch"]
    for vowel in "a e i on ur é".split()
]
_COMMON_WORDS = "at at at is by my to of for the and de la name call key net".split()
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": "0123456789abcdef",
    "~": string.ascii_letters + string.digits,
}


def create_labelled_examples(
    spark: SparkSession, n_texts: int = 4_000, seed: int = 0
) -> DataFrame:
    """Return ``n_texts`` synthetic rows with ``LABELLED_TEXT_SCHEMA``. The output is deterministic for a given seed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(make_examples(n_texts, seed)), LABELLED_TEXT_SCHEMA
    )


def make_examples(n_texts: int, seed: int = 0) -> list[dict]:
    """Generate the rows for ``create_labelled_examples``."""
    rng, examples = random.Random(seed), []
    for _ in range(n_texts):
        text, spans = _generate_filler_text(rng), []
        for _ in range(rng.randint(1, 3)):
            phrase = _fill_template(
                rng.choice(rng.choice([PII_TEMPLATES, NON_PII_TEMPLATES])), rng
            )
            if label_match := re.fullmatch(r"(.*)\[(\w+):(.*)](.*)", phrase):
                prefix, kind, value, suffix = label_match.groups()
                spans.append(
                    {
                        "kind": kind,
                        "start": len(text + prefix),
                        "end": len(text + prefix + value),
                    }
                )
                phrase = prefix + value + suffix
            text += (
                phrase
                + rng.choice([" ", " ", " ", ". ", ", ", "\n", "!! "])
                + _generate_filler_text(rng)
            )
        use_uppercase = rng.random() < 0.1 and all(
            span["kind"] not in ("name", "address") for span in spans
        )
        examples.append(
            {"text": text.upper() if use_uppercase else text, "spans": spans}
        )
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    while "(" in template:
        template = re.sub(
            r"\(([^()]*)\)", lambda match: rng.choice(match[1].split("|")), template
        )
    template = re.sub(
        r"[#^~]", lambda match: rng.choice(_PLACEHOLDER_CHARSETS[match[0]]), template
    )
    template = re.sub(
        r"\{[wW]}", lambda match: _word(rng, capital=match[0] == "{W}"), template
    )
    return re.sub(r"`([^`]*)`", r"(\1)", template)


def _word(rng: random.Random, capital: bool) -> str:
    word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 3, 4, 5, 7, 11])))
    return word.capitalize() if capital else word


def _generate_filler_text(rng: random.Random) -> str:
    """Generate filler: usually short prose, sometimes a long heading, a repeated word, table cells or markup."""

    def sample_word(capital: bool) -> str:
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else _word(rng, capital=False)
        )
        return word.capitalize() if capital else word

    if rng.random() < 0.05:
        return "".join(
            sample_word(capital=True) + " " for _ in range(rng.randint(5, 25))
        )
    if rng.random() < 0.08:
        return (sample_word(rng.random() < 0.5) + " ") * rng.randint(5, 25)
    separators = (
        [" "] * 8 + [", ", ". ", ".\n"]
        if rng.random() < 0.8
        else [" | ", "*** ", "### ", "$$$ ", " - ", "%%% "]
    )
    return "".join(
        sample_word(rng.random() < 0.2) + rng.choice(separators)
        for _ in range(rng.randint(0, 6))
    )

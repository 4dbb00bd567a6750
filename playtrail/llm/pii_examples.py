"""Synthetic training data for the PII tagger, for use until a corpus has labelled examples of its own.

All examples are generated from templates. The tagger only uses token shapes and cue words, so random letters
stand in for real words. Non-PII numbers are included as negative examples.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playtrail.llm.corpus import arrow_schema, to_record_batch

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a template, # is a random digit and a placeholder in braces is a random token of that type.
# Each entry is (PII kind, possible prefixes, value templates).
PII_TEMPLATES = (
    (
        "email",
        ("", "mail"),
        (
            "{word}@{word}.com",
            "{word}.##@{word}#.{word}.org",
            "{Word}_{word}@{word}.co.uk",
        ),
    ),
    (
        "email",
        ("", "mail"),
        ("{word} [at] {word} [dot] com", "{word}.{word} (at) {word} (dot) org"),
    ),
    (
        "ip",
        ("", "host"),
        ("1##.##.#.1##", "##.1##.##.#", "1##.1##.1##.##", "#.##.1##.##"),
    ),
    (
        "card",
        ("", "card"),
        ("################", "#### #### #### ####", "####-####-####-####"),
    ),
    (
        "phone",
        ("", "call", "Tel."),
        ("+# (###) ###-####", "(###) ###-####", "###-###-####", "+## ## #### ####"),
    ),
    (
        "phone",
        ("call", "phone", "Phone:", "Tel.", "fax", "mobile"),
        ("0#### ######", "###-####", "0## #### ####"),
    ),
    ("id", ("", "SSN"), ("###-##-####",)),
    (
        "id",
        ("passport", "IBAN", "account"),
        ("C########", "DE####################", "#########"),
    ),
    ("secret", ("",), ("{KEY}", "sk_{Key}")),
    (
        "secret",
        ("password:", "password =", "token =", "TOKEN =", "api_key:", "Bearer"),
        ("{hex}", "{Key}", "{word}##"),
    ),
    (
        "name",
        ("Mr", "Mrs.", "Ms.", "Dr.", "Frau", "Mme", "Dear"),
        ("{Word}", "{Word} {Word}", "{Word} {Word}-{Word}"),
    ),
    (
        "name",
        ("my name is", "Name:", "signed", "Regards,"),
        ("{Word} {Word}", "{Word} J. {Word}"),
    ),
    (
        "address",
        ("", "at"),
        (
            "# {Word} Street",
            "## {Word} Road",
            "### {Word} {Word} Avenue",
            "#### {Word} Lane",
        ),
    ),
)
NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "19##",
        "#####",
        "#,###,###",
        "##.##",
        "$##.##",
        "##%",
        "(19##)",
        "19##-20##",
        "[#]",
        "#th",
    ),
    *(
        "20##-0#-1#",
        "1#/0#/20##",
        "##:##",
        "v#.#.#",
        "version #.",
        "{WORD}-{WORD} #.#.",
        "{WORD}#",
        "{word}##",
    ),
    *(
        "# {Word} {Word}",
        "## {Word}",
        "{Word} {Word}",
        "{Word} {Word} {Word},",
        "{WORD} {WORD}",
        "{word} = {word}",
    ),
    *(
        "https://{word}.org/{word}/###",
        "{word}.{word}",
        "{word}_{word}()",
        "{word}-{word}",
        "{word}'s",
        "-",
        "&",
    ),
    *(
        "at",
        "At",
        "at {word}",
        "at {Word}",
        "dot",
        "key",
        "token",
        "name",
        "the name is",
        "call",
        "road",
        "account",
    ),
    *("password", "secret", "dear", "commit {hex}"),
)
_PUNCTUATION = ("",) * 12 + (",", ",", ".", ".", ":", ";", "?", "!")
_DECORATIONS = ("!!", "...", "**", "#", "$", "%", "&", ")")


def generate_synthetic_examples(
    spark: SparkSession, lines: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``lines`` labelled examples. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    batch = to_record_batch(
        [
            _generate_line(rng) if i % 10 else _generate_heading_or_list(rng)
            for i in range(lines)
        ],
        arrow_schema(EXAMPLES_SCHEMA),
    )
    return spark.createDataFrame(pa.Table.from_batches([batch]))


def _generate_line(rng: random.Random) -> tuple[str, list[tuple]]:
    """Generate a line of words, non-PII values and labelled PII, occasionally uppercased or with symbols added."""
    text, spans = "", []
    suffixes = _DECORATIONS if rng.random() < 0.1 else _PUNCTUATION
    for _ in range(rng.randint(1, 14)):
        # A capitalized word directly after a name would look like part of the name.
        follows_name = (
            spans and spans[-1][0] == "name" and spans[-1][2] == len(text) - 1
        )
        sample = 1 if follows_name else rng.random()
        if sample < 0.1:
            kind, prefixes, templates = rng.choice(PII_TEMPLATES)
            text += f"{rng.choice(prefixes)} ".lstrip()
            value = _fill_template(rng.choice(templates), rng)
            spans.append((kind, len(text), len(text) + len(value)))
        elif sample < 0.3:
            value = _fill_template(rng.choice(NON_PII_TEMPLATES), rng)
        else:
            value = _fill_template("{Word}" if text[-2:-1] in ".?!" else "{word}", rng)
        text += f"{value}{rng.choice(suffixes)} "
    return text.upper() if rng.random() < 0.08 else text, spans


def _generate_heading_or_list(rng: random.Random) -> tuple[str, list[tuple]]:
    """Generate a negative example: a run of same-shaped words that is not a name, even when capitalized."""
    word_template = rng.choice(
        ["{Word}", "{Word}", "{WORD}", "{word}", "at"]
    ) + rng.choice(["", "", ",", ".", "!"])
    return _fill_template(" ".join([word_template] * rng.randint(3, 30)), rng), []


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_key(alphabet: str) -> str:
        return (
            random_string(alphabet, 8, 16)
            + rng.choice(string.digits)
            + random_string(alphabet, 8, 16)
        )

    generators = {
        "#": lambda: random_string(string.digits, 1, 1),
        "{word}": lambda: random_string(string.ascii_lowercase, 1, 14),
        "{Word}": lambda: random_string(string.ascii_lowercase, 1, 12).capitalize(),
        "{WORD}": lambda: random_string(string.ascii_uppercase, 2, 5),
        "{hex}": lambda: random_string(string.digits + "abcdef", 16, 40),
        "{Key}": lambda: random_key(string.digits + string.ascii_letters),
        "{KEY}": lambda: random_key(string.digits + string.ascii_uppercase),
    }
    return re.sub(r"#|\{\w+\}", lambda match: generators[match[0]](), template)

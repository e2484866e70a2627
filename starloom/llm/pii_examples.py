"""A small synthetic dataset for bootstrapping a PII tagger. Add labelled rows from your own corpus to extend it.

Real PII can't be shipped, so every value is randomly generated from a template and embedded in filler text.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.llm.pii import SPANS_TYPE
from starloom.sources.tables import create_small_df

# Placeholders: # is a digit, % a hex digit, & a number up to 255, * a letter or digit, ^ an uppercase letter or digit,
# ~ a word, and $ a capitalised word.
PII_TEMPLATES = {
    "email": (
        "~.~@~.com",
        "~.##@~#.~.com",
        "~@~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
    ),
    "ip": ("&.&.&.&", "&.&.#.&", "10.#.&.&", "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%"),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    "ssn": ("###-##-####",),
    "secret": ("%" * 32, "%" * 40, "*" * 24, "*" * 40, "^" * 20),
    "name": ("$ $",),
}
# Surrounding text for each PII kind. Only names can't be recognised without context.
CONTEXT_TEMPLATES = {
    "email": ("{}", "{}", "mail {}", "Email: {}", "<{}>"),
    "ip": ("{}", "{}", "from {}", "host={}"),
    "card": ("{}", "{}", "card {}", "Visa: {}"),
    "phone": ("{}", "{}", "call {}", "Tel: {}", "phone {}"),
    "ssn": ("{}", "SSN {}", "ssn: {}"),
    "secret": (
        'token = "{}"',
        "api_key={}",
        "secret: {}",
        "password = '{}'",
        "Bearer {}",
    ),
    "name": (
        "Mr {}",
        "Mr. {}",
        "Mrs. {}",
        "Ms {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
    ),
}
# Hard negatives: values that only resemble PII.
NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "#.#",
    "version #.#.#",
    "v#.##",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#:##",
    "##.## EUR",
    "#,###",
    "#,###,###",
    "pages ###-###",
    "19##-20##",
    "(19##)",
    "[##]",
    "order #######",
    "CC BY-NC #.0",
    '"~"',
    "~ = #",
    "~-~",
    "~'s",
    "(~)",
    "at ~",
    "~_~",
    "www.~.com",
    "~.txt",
)
# Capitalised words with no title aren't names. Common in prose, they're sampled as often as all `NON_PII_TEMPLATES`.
NON_NAME_TEMPLATES = (
    "$ $",
    "$ $ $",
    "$ $ $,",
    "the $ $",
    "~ is $ $",
    "$. $ $",
    "~. $ $",
    "~. $ $,",
    "~. $ ~,",
    "$. $ ~",
)
_ENDINGS = ("",) * 14 + (
    ".",
    ".",
    ".",
    ",",
    ",",
    ".\n",
    ":",
    "!!",
    "?",
    " |",
    " -",
    "***",
    "###",
    "%%%",
    "$$$",
    "&&&",
)
_COMMON_WORDS = (
    "the",
    "of",
    "and",
    "a",
    "to",
    "in",
    "is",
    "at",
    "on",
    "from",
    "my",
    "de",
    "la",
    "der",
    "und",
)


def create_synthetic_dataset(
    spark: SparkSession, num_rows: int = 2400, seed: int = 0
) -> DataFrame:
    """Return the `text` and `spans` of synthetic sentences, each containing PII, hard negatives, or both."""
    return create_small_df(
        spark,
        generate_examples(num_rows, seed),
        StructType.fromDDL(f"text string, spans {SPANS_TYPE}"),
    )


def generate_examples(num_rows: int, seed: int) -> list[dict]:
    rng, examples = random.Random(seed), []
    for _ in range(num_rows):
        text, spans = _random_filler(rng), []
        for _ in range(rng.randint(1, 2)):
            if rng.random() < 0.45:
                kind = rng.choice([*PII_TEMPLATES, "name"])
                prefix, suffix = rng.choice(CONTEXT_TEMPLATES[kind]).split("{}")
                value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
                spans.append(
                    {
                        "kind": kind,
                        "start": len(text + prefix),
                        "end": len(text + prefix + value),
                    }
                )
                text += prefix + value + suffix
            else:
                text += _fill_template(
                    rng.choice(rng.choice([NON_PII_TEMPLATES, NON_NAME_TEMPLATES])), rng
                )
            text += f"{rng.choice(_ENDINGS)} {_random_word(rng)} {_random_filler(rng)}"
        examples.append({"text": text, "spans": spans})
    return examples


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            string.ascii_lowercase + "éüñ", k=min(2 + int(rng.expovariate(0.2)), 34)
        )
    )


def _random_filler(rng: random.Random) -> str:
    """Generate a few filler words: usually prose, occasionally all-caps text or a single repeated word."""
    text = ""
    style = rng.choices(["prose", "shouting", "stuttering"], [8, 1, 1])[0]
    for _ in range(rng.randint(0, 6)):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.25 else _random_word(rng)
        if not text or text.rstrip().endswith("."):
            word = word.title()
        if style == "stuttering":
            return f"{word} " * rng.randint(2, 8)
        text += (
            f"{word.upper() if style == 'shouting' else word}{rng.choice(_ENDINGS)} "
        )
    return text


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "%": string.digits + "abcdef",
        "*": string.digits + string.ascii_letters,
        "^": string.digits + string.ascii_uppercase,
    }
    generators = {
        "~": lambda: _random_word(rng),
        "$": lambda: _random_word(rng).title(),
        "&": lambda: str(rng.randrange(256)),
    }
    return "".join(
        (
            generators[char]()
            if char in generators
            else rng.choice(alphabets.get(char, char))
        )
        for char in template
    )

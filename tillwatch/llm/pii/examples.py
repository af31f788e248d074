"""Synthetic training data for the PII tagger when no annotations are available.

Short corpus excerpts provide the context around each entity. Synthetic entities of every kind and format are inserted
into them, along with hard negatives that resemble PII, such as versions, prices, dates and order numbers.
"""

from collections.abc import Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import sanitise_text
from tillwatch.llm.labelled import hash_sample
from tillwatch.llm.pii.patterns import KINDS, Span, passes_luhn
from tillwatch.llm.pii.segments import WORD_CLASSES

# Templates for each PII kind. "#" is a digit, "^" an uppercase letter, "?" either, "~" a hex digit, and a name in
# braces a placeholder resolved below. If a template contains "<" and ">", only the text between them is the entity.
_PII_TEMPLATES = {
    "email": """{word}@{word}.{tld} | {word}.##@{word}#.{word}.{tld} | {word} at {word} dot {tld}
        | {word} dot {word} at {word} dot {tld} | {word}.## at {word}# dot {word} dot {tld}
        | {word}.{word} at {word} dot {word} dot {tld} | {word} [at] {word} [dot] {tld} | {word}[at]{word}[dot]{tld}
        | {word}.## [at] {word}# [dot] {word} [dot] {tld} | {word} (at) {word} (dot) {tld}
        | {word}.{word}(at){word}.{tld} | {word}.## [at] {word}#.{word}.{tld} | {word} @ {word}.{tld}""",
    "ip": """{byte}.{byte}.{byte}.{byte} | {byte}.{byte}.{byte}.{byte} | 2001:db8::~~~~:~~~
        | 2001:db8:~~~~:~~~~:~~~:~~~~:~~:~~~~ | {byte}[.]{byte}[.]{byte}[.]{byte}
        | {byte} dot {byte} dot {byte} dot {byte}""",
    "card": """4############### | 5############### | 4### #### #### #### | 5###-####-####-#### | 4###.####.####.####
        | 37## ###### ##### | 37############# | 36############ | 6### #### #### #### ###""",
    "phone": """+1 (###) 555-#### | +1 (###) 555-#### | (###) 555-#### | ###-555-#### | ###.555.#### | 1-###-555-####
        | +1 ### 555 #### | +1-###-555-#### | +## ## #### #### | +## ### ####### | +## # ## ## ## ## | +## ### ### ###
        | +########### | 0# ## ## ## ## | 0## #### #### | {phone_cue} <0### #######> | {phone_cue}: <##########>
        | {phone_cue} <555-####> | {phone_cue} <### 555 ####> | {phone_cue}: <### ### ###>""",
    "name": """{Given_name} {Word} | {Given_name} {Word} | {Given_name} ^. {Word} | {Given_name} {Given_name} {Word}
        | {Title}. <{Word}> | {Title} <{Word}> | {Title}. <{Given_name} {Word}> | {Title}. <{Word} {Word}>
        | my name is <{Word} {Word}> | my name is <{Given_name} {Word}> | Name: <{Word} {Word}>
        | Dear <{Given_name}>, | Dear <{Given_name} {Word}>, | signed by <{Word} {Word}>
        | Sincerely, <{Word} {Word}>""",
    "address": """### {Word} {Street} | ## {Word} {Word} {Street} | #### {Word} {Street} | # {Word} {Street}
        | ## {Word} {Street}, {Word} ##### | ### {Word} {Street}, {Word}, ^^ ##### | {Word}straße ##
        | {Word}straße #, ##### {Word} | ## {street_first} {Word} | ## {street_first} de la {Word}
        | ## {street_first} {Word}, ##### {Word} | {Street_first} {Word} ##""",
    "birth_date": """{birth_cue} <19##-0#-1#> | born on <19##-0#-2#> | DOB: <0#/1#/19##> | {birth_cue}: <1#.0#.19##>
        | date of birth: <1#/0#/19##> | born on <1# {Month} 19##> | born <{Month} #, 19##> | geboren am <0#.0#.19##>
        | born on <{Month} 2#, 19##> | {Birth_cue}: <19##-0#-1#>""",
    "iban": """DE## #### #### #### #### ## | DE#################### | GB## ^^^^ #### #### #### ##
        | FR## #### #### #### #### #### ### | ES## #### #### #### #### #### | GB##^^^^##############""",
    "national_id": "###-##-#### | SSN <###-##-####> | SSN: <### ## ####> | {id_cue} <^########> | ########-^",
}
_HARD_NEGATIVE_TEMPLATES = """version #.# | Version #.#. | version #. | ^^ ^^-^^ #.#. | v#.##.# | #.#.# | 9##.###.#.### | in 19##
    | 20## | 19##-20## | on 20##-0#-1# | 20##-0#-1# | 0#/1#/20## | on 1# {Month} 20## | {Month} #, 20## | 1#.0#.20##
    | at 1#:3# | 0#:1#:2# | $#,###.## | ##.## | ##% | # | ## | ### | ## {Word} | ##### | # ### ### | ## ## ##
    | order ########## | ############# | ISBN 978-#-###-#####-# | pages ###-### | {Word} ### | {Word} {Word}
    | {Word} {Word} {Word} | {Word} ^^^ {Word} | at {word} | at {Word} | {word} at {word}.{tld} | dot | the dot {word}
    | @{word} | {word}.{tld} | {word}=~~~~~~~~~~~~~~~~~~ | {word} = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"
    | ^^^^???????????????? | ^^^???????????# | ????????
    | {Word} {Street} | {given_name} | {Given_name}. {Word} | name {word} | dear {word}
    | # ms | {not_a_card} | {not_a_card} | {not_a_card}"""
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": digits + "abcdef",
    "?": ascii_uppercase + digits,
}
_EXCERPT_CHARS = 160
_PII_CUE_WORDS = [
    "dot",
    "ssn",
    *(
        word
        for name in ("given_name", "title", "name_cue")
        for word in WORD_CLASSES[name]
    ),
]
_PII_CUE_PATTERN = rf"(?i)[0-9@]|[\[(]at[\])]|\b(?:{'|'.join(_PII_CUE_WORDS)})\b"


def weak_examples(
    docs: DataFrame, size: int = 5000, max_excerpts: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` rows of ``text`` and ``spans`` from a hash sample of up to ``max_excerpts`` from ``docs``.

    Excerpts containing a PII cue are excluded because any PII in them is unlabelled. If no excerpts remain, random
    words are used as context instead.
    """
    text = sanitise_text()
    start = (
        F.pmod(F.xxhash64(text), F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1)))
        + 1
    )
    excerpts = docs.select(
        text.substr(start.cast("int"), F.lit(_EXCERPT_CHARS)).alias("excerpt")
    )
    sample = (
        hash_sample(excerpts, max_excerpts)
        .filter(~F.col("excerpt").rlike(_PII_CUE_PATTERN))
        .collect()
    )
    generator = _ExampleGenerator(
        Random(seed), [words for row in sample if (words := row.excerpt.split())]
    )
    texts, spans = zip(*(generator.line() for _ in range(size)))
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return docs.sparkSession.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, pa.list_(span_type))})
    )


class _ExampleGenerator:
    """Generates random training lines. Also serves as the ``str.format_map`` mapping that samples placeholders."""

    def __init__(self, rng: Random, excerpts: Sequence[list[str]]):
        self._random = rng
        self._excerpts = excerpts or [
            [self["word"] for _ in range(20)] for _ in range(100)
        ]

    def line(self) -> tuple[str, list[Span]]:
        """Generate a line and its spans: one to three entities or hard negatives, possibly adjacent, in context."""
        rng, spans = self._random, []
        text = self._words(rng.choice([0, 1, 2, 3, 3]))
        for _ in range(rng.choice([1, 1, 2, 2, 3])):
            kind = rng.choice(KINDS) if rng.random() < 0.65 else None
            prefix, entity, suffix = self._insertion(kind)
            if kind:
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
            text += (
                prefix + entity + (suffix or rng.choice(["", "", "", ".", ","])) + " "
            )
            text += self._words(rng.choice([0, 0, 1, 2, 3]))
        return text + self._words(rng.choice([0, 2, 2])), spans

    def __getitem__(self, placeholder: str) -> str:
        rng = self._random
        if placeholder[0].isupper():
            return self[placeholder.lower()].capitalize()
        match placeholder:
            case "word":
                return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))
            case "tld":
                return rng.choice(["example", "test", "invalid"])
            case "byte":
                return str(rng.randrange(256))
            case "not_a_card":
                return self._number(
                    rng.choice(_PII_TEMPLATES["card"].split("|")).strip(),
                    is_valid=False,
                )
        return rng.choice(WORD_CLASSES[placeholder])

    def _insertion(self, kind: str | None) -> tuple[str, str, str]:
        template = self._random.choice(
            _PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES).split("|")
        ).strip()
        rendered = (
            self._number(template, is_valid=True)
            if kind == "card"
            else self._spelled(template).format_map(self)
        )
        prefix, _, rest = rendered.rpartition("<")
        entity, _, suffix = rest.partition(">")
        return prefix, entity, suffix

    def _number(self, template: str, is_valid: bool) -> str:
        while True:
            number = self._spelled(template)
            if passes_luhn("".join(filter(str.isdigit, number))) == is_valid:
                return number

    def _spelled(self, template: str) -> str:
        return "".join(
            self._random.choice(_ALPHABETS.get(char, char)) for char in template
        )

    def _words(self, count: int) -> str:
        words = self._random.choice(self._excerpts)
        start = self._random.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + count])

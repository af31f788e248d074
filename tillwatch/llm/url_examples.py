"""A small labelled URL dataset for bootstrapping until real labels are available. All URLs are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Keywords for site categories to exclude from a training corpus, followed by keywords for allowed sites.
_BLOCKED_TOPICS = {
    "gambling": "casino bet bets betting poker slots jackpot roulette lotto wager bookmaker",
    "adult": "adult xxx porn escort nude erotic hookup fetish camgirls",
    "pharmacy spam": "pills viagra cialis meds steroids noprescription slimming",
    "advertising": "ads adserver track tracker clicks popunder banners affiliate doorway",
    "link spam": "spam backlinks linkfarm scraper autoblog followers",
    "piracy": "warez torrent keygen cracked nulled",
    "fraud": "phishing giveaway prize payday sweepstakes getrich malware",
}
_ALLOWED_WORDS = """academy archive astronomy atlas bakery biology books city climate college community council cycling docs
    encyclopedia engineering forum gallery garden gazette history hospital institute journal kitchen language library
    magazine manual maps museum music nature news physics poetry press recipes research review school science
    software sports studio theatre travel tribune university weather wiki workshop""".split()
_FILLER_WORDS = "best cheap club daily easy free go hub live my now online plus pro the top web win world zone".split()
_PATH_SEGMENTS = "en de fr es about article articles blog category index page post posts view".split()
_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.", "cdn.")
# The domains that RFC 2606 reserves for examples.
_DOMAINS = ("example.com", "example.net", "example.org", "example", "test")


def generate_training_urls(
    spark: SparkSession, size: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``url`` and ``blocked`` columns. Both classes share subdomains, domains and filler; only topics differ."""
    rng = Random(seed)
    labels = [rng.random() < 0.25 for _ in range(size)]
    return spark.createDataFrame(
        pa.table(
            {"url": [_generate_url(rng, label) for label in labels], "blocked": labels}
        )
    )


def _generate_url(rng: Random, is_blocked: bool) -> str:
    def generate_benign_word() -> str:
        syllables = (
            rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return rng.choice(
            [rng.choice(_ALLOWED_WORDS), rng.choice(_FILLER_WORDS), "".join(syllables)]
        )

    host_words = [generate_benign_word() for _ in range(rng.randint(1, 2))]
    slug = [generate_benign_word() for _ in range(rng.randint(0, 3))]
    if is_blocked:
        keywords = rng.choice(list(_BLOCKED_TOPICS.values())).split()
        keyword_location = rng.choice(["host", "host", "both", "path"])
        if keyword_location != "path":
            host_words[rng.randrange(len(host_words))] = rng.choice(keywords)
        if keyword_location != "host":
            slug[:1] = [rng.choice(keywords)]
    host = f"{rng.choice(_SUBDOMAINS)}{rng.choice(['-', '-', '']).join(host_words)}.{rng.choice(_DOMAINS)}"
    segments = [
        *rng.sample(_PATH_SEGMENTS, rng.randint(0, 2)),
        "-".join(slug) or str(rng.randrange(10_000)),
    ]
    return f"https://{host}/{'/'.join(segments)}{rng.choice(['', '', '/', '.html', '.php'])}"

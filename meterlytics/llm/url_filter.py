"""URL filtering by two character models, one of accepted and one of rejected URLs.

Host rules decide first.  URLs whose host names a rejected trade and all others train two
smoothed Markov models of variable order: an order's estimate is blended with that of the next
shorter context, so a rare context leans on shorter ones.  A URL that no rule fits is judged by
the difference of its log-likelihoods per character, against a threshold calibrated on both kinds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.corpus import stored
from meterlytics.sources.tables import read_table

#: Verdict and place of each rule: a host with its subdomains, and how the path starts.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Words in a host that make its URLs examples of rejected ones.
REJECTED_WORDS = ("bets", "casino", "pills", "poker", "porn", "spam", "viagra")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Characters before the one that a model predicts.
ORDER = 3

#: A character takes 5 bits: start, 26 letters, digit, "-", ".", "/" and any other.  So there are
#: at most 2 ** (5 * (ORDER + 1)), about a million, contexts with a next character to broadcast.
BITS = 5

#: How many observations the estimate of the shorter context weighs.
SHORTER_WEIGHT = 4.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: after the first "://" up to "/", "?", "#" or end, then up to "?", "#" or end.

    The host's A-Z are lower-cased.  Null URLs and those without "://" have an empty host and path.
    """
    text = F.coalesce(url, F.lit(""))
    start = F.instr(text, "://")
    rest = F.when(start > 0, F.substring(text, start + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*(/[^?#]*)?", 1)
    return F.translate(host, UPPER, LOWER), F.coalesce(path, F.lit(""))


def with_rules(df: DataFrame, rules=RULES, url: str = "url") -> DataFrame:
    """Add host, path, and the rule and rule_verdict of the longest rule that fits, null if none does."""
    host, path = url_parts(F.col(url))
    split = df.withColumn("host", host).withColumn("path", path)
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, place in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = place.partition("/")
        fits = ((F.col("host") == rule_host) | F.col("host").endswith("." + rule_host)) & F.col("path").startswith(slash + rest)
        rule, verdict = F.when(fits, place).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return split.withColumn("rule", rule).withColumn("rule_verdict", verdict)


def _grams(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each character of a URL: the character and those before it as one number."""
    plain = F.lower(F.concat("host", "path"))
    # Each character becomes one whose low five bits are its number: "`" 0, letters 1-26, others 27-31.
    coded = F.regexp_replace(F.translate(plain, "0123456789-./", "{{{{{{{{{{|}~"), "[^a-z{|}~]", "\x7f")
    padded = F.concat(F.lit("`" * ORDER), coded)
    at = F.explode(F.sequence(F.lit(1), F.length("_padded") - ORDER))
    rows = df.withColumn("_padded", padded).filter(F.length("_padded") > ORDER).select(*keep, "_padded", at.alias("_at"))
    gram = F.lit(0)
    for i in range(ORDER + 1):
        letter = F.ascii(F.substring(F.col("_padded"), F.col("_at") + i, F.lit(1))).bitwiseAND((1 << BITS) - 1)
        gram = F.shiftleft(gram, BITS).bitwiseOR(letter)
    return rows.select(*keep, gram.alias("gram"))


def _last(column: str, characters: int) -> Column:
    return F.col(column).bitwiseAND((1 << (BITS * characters)) - 1)


def log_ratios(grams: DataFrame) -> DataFrame:
    """For each gram, how much likelier its last character is after the others in accepted URLs.

    ``grams`` has gram, accepted and rejected (counts, which may be zero); the result has gram
    and ratio, the difference of the two models' natural logarithms.
    """
    counts = ["accepted", "rejected"]
    shorter = None
    for length in range(1, ORDER + 2):
        seen = grams.groupBy(_last("gram", length).alias("gram")).agg(*[F.sum(c).alias(c) for c in counts])
        seen = seen.withColumn("context", F.shiftright("gram", BITS))
        totals = seen.groupBy("context").agg(*[F.sum(c).alias(f"{c}_all") for c in counts])
        joined = seen.join(totals, "context")
        if shorter is None:
            for c in counts:
                joined = joined.withColumn(f"{c}_before", F.lit(1.0 / (1 << BITS)))
        else:
            before = shorter.select(F.col("gram").alias("_end"), *[F.col(f"{c}_p").alias(f"{c}_before") for c in counts])
            joined = joined.withColumn("_end", _last("gram", length - 1)).join(before, "_end")
        blended = [
            ((F.col(c) + SHORTER_WEIGHT * F.col(f"{c}_before")) / (F.col(f"{c}_all") + SHORTER_WEIGHT)).alias(f"{c}_p")
            for c in counts
        ]
        shorter = joined.select("gram", *blended)
    return shorter.select("gram", F.log(F.col("accepted_p") / F.col("rejected_p")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score as many standard deviations from the mean of accepted examples as from that of rejected ones."""
    rows = scored.groupBy("is_rejected").agg(F.avg("score"), F.coalesce(F.stddev("score"), F.lit(0.0)))
    found = {is_rejected: (mean, spread + 1e-9) for is_rejected, mean, spread in rows.collect()}
    if len(found) < 2:
        return math.inf if True in found else -math.inf
    (good, good_spread), (bad, bad_spread) = found[False], found[True]
    return (good * bad_spread + bad * good_spread) / (good_spread + bad_spread)


def judged(df: DataFrame, key: str, rules=RULES, url: str = "url") -> DataFrame:
    """Judge every URL: key, host, path, rule, score (per character) and verdict, ``allow`` or ``block``.

    Equal URLs train and are scored once.  A URL without host and path scores 0.  Without
    examples of both kinds, all URLs that no rule fits follow the one kind there is.
    """
    ruled = stored(with_rules(df.select(key, url), rules, url).drop(url), "url-rules")
    places = ruled.select("host", "path").distinct()
    places = places.withColumn("is_rejected", F.col("host").rlike("|".join(REJECTED_WORDS)))
    letters = _grams(places, ["host", "path", "is_rejected"])
    counts = letters.groupBy("gram").agg(F.count_if(~F.col("is_rejected")).alias("accepted"), F.count_if("is_rejected").alias("rejected"))
    model = stored(log_ratios(stored(counts, "url-grams")), "url-model")
    per_url = letters.join(F.broadcast(model), "gram").groupBy("host", "path", "is_rejected")
    scores = stored(per_url.agg(F.avg("ratio").alias("score")), "url-scores")
    threshold = _threshold(scores)
    scored = ruled.join(scores.drop("is_rejected"), ["host", "path"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    by_model = F.when(F.col("score") >= F.lit(threshold), "allow").otherwise("block")
    return scored.select(key, "host", "path", "rule", "score", F.coalesce("rule_verdict", by_model).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judged(read_table(spark, data_dir, "pages"), "page_id").select("page_id", "host", "path", "rule", "verdict", "score")

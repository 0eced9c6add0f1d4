"""URL verdicts: host and path rules, then a naive Bayes score of segmented words.

Hosts run words together (``freebets``).  Every distinct run of letters in hosts and
paths is split into the likeliest sequence of words by unigram counts from the text of
all pages.  A multinomial naive Bayes model then scores the words of a URL.  It learns
from the table itself: URLs with a word of ``BAD_WORDS`` are examples of blocked ones,
the others of allowed ones, so words that come with bad ones count as well.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load

# Words in hosts of adult, gambling, pill, spam and advertising sites.
BAD_WORDS = ("adult", "ads", "adserver", "bet", "bets", "casino", "escort", "payday", "pills", "poker", "porn", "sex",
             "slots", "spam", "torrent", "viagra", "warez", "xxx")
# The longest rule that fits a URL decides; each is a host and its subdomains, then the start of the path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))
LONGEST_WORD = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LETTERS = r"[^\p{L}]+"


def _rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as a struct (size, rule, verdict), or null; of equal ones the last by text."""
    fits = []
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        fit = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*fits)


def _split(found: list, size: int, total: int) -> list[int]:
    """Where the likeliest words of a run of ``size`` letters begin and end; found: (start, word, count) of all known words in it.

    An unknown word costs ten times more for each letter.
    """
    known = {(start, start + len(word)): math.log(n / total) for start, word, n in found}
    best = [(0.0, 0)] + [(-math.inf, 0)] * size
    for end in range(1, size + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            cost = known.get((start, end), -math.log(total) - math.log(10) * (end - start))
            best[end] = max(best[end], (best[start][0] + cost, start))
    cuts = [size]
    while cuts[-1]:
        cuts.append(best[cuts[-1]][1])
    return cuts[::-1]


def segment(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Split distinct ``run`` strings into ``words`` by the unigram table ``counts`` (word, n).

    Only counts of words that occur in a run leave their table.
    """
    total = int(counts.agg(F.sum("n")).first()[0] or 0) + 1
    starts = F.sequence(F.lit(0), F.length("run") - 1)
    inside = (runs.select("run", F.explode(starts).alias("start"))
              .select("run", "start", F.explode(F.sequence(F.lit(1), F.least(F.length("run") - F.col("start"), F.lit(LONGEST_WORD)))).alias("size"))
              .select("run", "start", F.expr("substring(run, start + 1, size)").alias("word")))
    found = (inside.join(counts, "word").groupBy("run")
             .agg(F.collect_list(F.struct("start", "word", "n")).alias("found")))
    cuts = F.udf(lambda found, size: _split(found or [], size, total), "array<int>")
    split = runs.join(found, "run", "left").select("run", cuts("found", F.length("run")).alias("cuts"))
    return split.select("run", F.expr("transform(slice(cuts, 2, size(cuts)), (end, i) -> substring(run, cuts[i] + 1, end - cuts[i]))").alias("words"))


def url_verdicts(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES,
                 bad_words: tuple[str, ...] = BAD_WORDS) -> DataFrame:
    """(page_id, host, path, rule, verdict, words, score) of each row of pages (page_id, url, html).

    ``host`` has A-Z in lower case; a null url or one without ``://`` has an empty
    host and path, no words, and the verdict of the model's prior.  ``verdict`` is
    the longest fitting rule's, else ``block`` if the log odds ``score`` exceed 0.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    parts = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    parts = parts.withColumn("letters", F.btrim(F.regexp_replace(F.lower(F.concat_ws(" ", "host", "path")), _LETTERS, " ")))
    bags = parts.groupBy("letters").agg(F.count("*").alias("urls")).checkpoint()
    runs = bags.select(F.explode(F.split("letters", " ")).alias("run")).where("run <> ''").distinct().checkpoint()
    spoken = pages.select(F.explode(F.split(F.lower(F.regexp_replace("html", r"<[^>]*>", " ")), _LETTERS)).alias("word"))
    seeds = pages.sparkSession.createDataFrame([(w,) for w in bad_words], "word string")
    counts = (spoken.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))
              .union(seeds.select("word", F.lit(100).cast("long"))).groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    words = segment(runs, counts)
    bag_words = (bags.select("letters", "urls", F.explode(F.split("letters", " ")).alias("run")).join(words, "run")
                 .groupBy("letters", "urls").agg(F.sort_array(F.flatten(F.collect_list("words"))).alias("words"))
                 .withColumn("bad", F.arrays_overlap("words", F.array(*map(F.lit, bad_words)))).checkpoint())
    each = bag_words.select("letters", "urls", "bad", F.explode("words").alias("word"))
    seen = each.groupBy("word").agg(*[F.sum(F.when(F.col("bad") == flag, F.col("urls")).otherwise(0)).alias(name)
                                      for name, flag in (("b", True), ("g", False))])
    b, g, v = (x or 0 for x in seen.agg(F.sum("b"), F.sum("g"), F.count("*")).first())
    odds = seen.select("word", (F.log((F.col("b") + 1) / (b + v + 1)) - F.log((F.col("g") + 1) / (g + v + 1))).alias("odds"))
    blocked, allowed = (bag_words.agg(F.sum(F.when(F.col("bad") == flag, F.col("urls")).otherwise(0))).first()[0] or 0 for flag in (True, False))
    prior = math.log((blocked + 1) / (allowed + 1))
    scores = each.join(odds, "word").groupBy("letters").agg((F.sum("odds") + prior).alias("score"))
    scored = bag_words.select("letters", "words").join(scores, "letters")
    judged = parts.join(scored, "letters", "left").withColumn("score", F.coalesce("score", F.lit(prior))).withColumn("fit", _rule(rules))
    method = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", method).alias("verdict"), "words", "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL verdict of every page."""
    return url_verdicts(load(spark, tables_dir, "pages"))

"""URL verdicts from a stated rule list, extended by association rules that Spark's FP-growth mines.

The stated rules label the urls that they fit. FP-growth finds combinations of
url tokens that go with a verdict; those with enough support and confidence
judge the urls that no stated rule fits. These urls count too: a rule must hold
its confidence over all urls with its tokens, those without a verdict included.
A mined rule is filed under the rarest of its tokens, so a url is only tested
against rules that share that token.

Tokens are the labels of the host and the parts of the path, wherever they
stand, unless these are numbers. Rare ones drop out for lack of support. A url that no rule fits is allowed. Null urls, and those without
``://``, have an empty host and path and are allowed. Repeated rows are judged
each; pages may be empty. Columns named like the results are replaced.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT = "="  # marks the verdict among the items of a url; tokens start with h or p


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the url's host, with A-Z lower-cased, and its path."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def stated_rule(rules: dict[str, str]) -> Column:
    """The longest fitting rule (length, rule, verdict) of host and path, or null; ``rules`` maps rule to verdict."""
    listed = []
    for rule, verdict in rules.items():
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        entry = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        listed.append(F.when(fits, entry))
    return F.array_max(F.array(*listed))


def tokens() -> Column:
    """The distinct tokens of host and path."""
    labels = F.filter(F.split("host", r"\."), lambda x: x != "")
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    words = F.filter(parts, lambda x: ~x.rlike(r"^\d+(\.\w+)?$"))
    return F.array_distinct(
        F.concat(F.transform(labels, lambda x: F.concat(F.lit("h"), x)), F.transform(words, lambda x: F.concat(F.lit("p"), x)))
    )


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """(antecedent, verdict, holding, right) from rows of (tokens, verdict).

    ``holding`` counts the rows with the antecedent, ``right`` those of them with the verdict.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    target = F.element_at("consequent", 1)
    mined = model.associationRules.where(target.startswith(VERDICT))
    right = F.round(F.col("support") * items.count())
    return mined.select("antecedent", F.substring(target, 2, 100).alias("verdict"), F.round(right / F.col("confidence")).alias("holding"), right.alias("right"))


def judge_tokens(sets: DataFrame, mined: DataFrame, confidence: float) -> DataFrame:
    """The verdict of the surest mined rule that each distinct token set holds: (tokens, mined).

    ``sets`` has the number ``urls`` of urls without a verdict for each token set.
    They lower the confidence of the rules that they hold.
    """
    each = sets.select("tokens", "urls", F.explode("tokens").alias("token"))
    common = each.groupBy("token").agg(F.count("*").alias("n"))
    filed = mined.select("*", F.explode("antecedent").alias("token")).join(common, "token")
    filed = filed.groupBy("antecedent", "verdict", "holding", "right").agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    fits = each.join(filed, "token").where(F.size(F.array_except("antecedent", "tokens")) == 0)
    sure = fits.groupBy("antecedent", "verdict", "token", "holding", "right").agg(F.sum("urls").alias("others"))
    sure = sure.withColumn("confidence", F.col("right") / (F.col("holding") + F.col("others"))).where(F.col("confidence") >= confidence)
    sure = sure.select("antecedent", "verdict", "token", "confidence", "right")
    rank = F.struct("confidence", "right", F.size("antecedent"), "verdict")
    fits = each.join(sure, "token").where(F.size(F.array_except("antecedent", "tokens")) == 0)
    return fits.groupBy("tokens").agg(F.max_by("verdict", rank).alias("mined"))


def judge(pages: DataFrame, rules: dict[str, str], support: float = 0.01, confidence: float = 0.9) -> DataFrame:
    """The pages with host, path, rule (the stated one, or null) and verdict (allow or block)."""
    parsed = with_host_and_path(pages).withColumn("_stated", stated_rule(rules)).withColumn("_tokens", tokens())
    labelled = parsed.where("_stated is not null").select(F.col("_tokens").alias("tokens"), F.col("_stated.verdict").alias("verdict"))
    open_ = parsed.where("_stated is null").groupBy(F.col("_tokens").alias("tokens")).agg(F.count("*").alias("urls"))
    mined = judge_tokens(open_, mine_rules(labelled, support, confidence), confidence)
    mined = mined.select(F.col("tokens").alias("_tokens"), F.col("mined").alias("_mined"))
    verdict = F.coalesce(F.col("_stated.verdict"), F.col("_mined"), F.lit("allow"))
    judged = parsed.join(mined, "_tokens", "left").withColumns({"rule": F.col("_stated.rule"), "verdict": verdict})
    return judged.drop("_stated", "_tokens", "_mined")

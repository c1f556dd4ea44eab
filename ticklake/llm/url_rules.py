"""Judging URLs by written rules and by token combinations learnt from labelled pages.

Written rules decide first.  For all other URLs, FP-growth finds combinations of URL
tokens that mostly belong to unwanted pages.  Such a combination is filed under its
rarest token, so that a URL is compared only with rules that share a token with it.
"""

from __future__ import annotations

from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.checkpoints import settled

ALLOW, BLOCK = "allow", "block"
_UNWANTED = "unwanted"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    """The path up to ``?``, ``#`` or the end; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_tokens(url: str) -> Column:
    """The distinct labels of the host and segments of the path, each marked with where it stands."""
    host = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host "), x))
    path = F.transform(F.split(path_of(url), "/"), lambda x: F.concat(F.lit("path "), x))
    return F.filter(F.array_distinct(F.concat(host, path)), lambda x: F.length(x) > 5)


def written_rule(url: str, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, as ``example.org/en/``) that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    host, path = host_of(url), path_of(url)

    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(rule), F.lit(rule)) for rule in ordered])


#: How many combinations may be expected to pass by chance, over all that are looked at.
CHANCE = 0.05


def token_names(labelled: DataFrame, least_pages: int = 5) -> DataFrame:
    """(token, name) of the tokens on ``least_pages`` pages or more; tokens on exactly the same pages share a name.

    Under a deep folder many path segments go together.  As one, they are a single
    item to combine and not every subset of them.
    """
    place = F.xxhash64("url").cast("decimal(20,0)")
    on = labelled.select(F.explode(url_tokens("url")).alias("token"), place.alias("page")).groupBy("token").agg(F.count("*").alias("n"), F.sum("page").alias("pages"))
    return on.where(F.col("n") >= least_pages).select("token", F.min("token").over(Window.partitionBy("n", "pages")).alias("name"))


def learnt_rules(
    labelled: DataFrame, support: float = 0.0, confidence: float = 0.7, least_pages: int = 5, names: DataFrame | None = None
) -> DataFrame:
    """Token combinations of unwanted pages, from ``labelled`` (url string, unwanted boolean).

    Returns (token, tokens, confidence): every combination that occurs with at least
    ``least_pages`` unwanted pages and whose pages are unwanted in at least ``confidence``
    of the cases, more often than chance explains.  The number of pages does not grow
    with the table, so that a host can be learnt however small its share.  ``support``
    asks for a share of all pages besides.  ``tokens`` are names by ``token_names``,
    ``token`` is the rarest of them.

    By chance, k of n pages are unwanted with a probability of at most exp(-d), where d
    is the log-likelihood ratio of the share k / n and the share among all pages.
    """
    rows = settled(labelled.select("url", F.coalesce("unwanted", F.lit(False)).alias("unwanted"), F.monotonically_increasing_id().alias("page")))
    names = token_names(rows, least_pages) if names is None else names
    held = rows.select("page", "unwanted", F.explode(url_tokens("url")).alias("token")).join(names, "token")
    items = settled(held.groupBy("page").agg(F.collect_set("name").alias("held"), F.max("unwanted").alias("unwanted")).select(
        F.when(F.col("unwanted"), F.array_append("held", _UNWANTED)).otherwise(F.col("held")).alias("items")))
    pages, unwanted = rows.agg(F.count("*"), F.count_if("unwanted")).first()
    count = items.count()
    # half a page less, as the product with the count is rounded up
    share = min(1.0, max(support * pages / max(1, count), (least_pages - 0.5) / max(1, count)))
    model = FPGrowth(minSupport=share, minConfidence=confidence).fit(items)
    looked_at = model.freqItemsets.count()
    usual = unwanted / max(1, pages)
    hits = F.round(F.col("support") * count)
    more = hits * F.log(F.col("confidence") / F.lit(usual or 1.0))
    rest = F.when(F.col("confidence") < 1, (hits / F.col("confidence") - hits) * F.log((1 - F.col("confidence")) / F.lit(1 - usual or 1.0))).otherwise(0.0)
    unlikely = (F.col("confidence") > usual) & (more + rest >= log(max(1, looked_at) / CHANCE))
    found = model.associationRules.where((F.col("consequent") == F.array(F.lit(_UNWANTED))) & (hits >= least_pages) & unlikely)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (
        found.select(F.col("antecedent").alias("tokens"), "confidence", F.explode("antecedent").alias("token"))
        .join(single, "token")
        .groupBy("tokens").agg(F.min(F.struct("freq", "token"))["token"].alias("token"), F.max("confidence").alias("confidence"))
        .select("token", "tokens", "confidence")
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", least_pages: int = 5, **limits: float) -> DataFrame:
    """One row per row of ``pages``: (id, host, path, rule, verdict, learnt).

    ``rule`` is the written rule that decided, ``learnt`` the token combination that did
    where no written rule fits.  URLs that neither covers are allowed, and so are null and
    empty ones.  Repeated rows each keep their row; other columns are ignored; an
    empty table on either side is fine.  ``least_pages`` and ``limits`` are those of
    ``learnt_rules``.
    """
    judged = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url")).withColumn("rule", written_rule("url", rules))
    names = settled(token_names(labelled, least_pages))
    index = learnt_rules(labelled, least_pages=least_pages, names=names, **limits)
    matched = (
        judged.where("rule is null and url is not null").select("url").distinct()
        .select("url", F.explode(url_tokens("url")).alias("token")).join(names, "token")
        .groupBy("url").agg(F.collect_set("name").alias("held")).withColumn("token", F.explode("held"))
        .join(index, "token").where(F.size(F.array_except("tokens", "held")) == 0)
        .groupBy("url").agg(F.max(F.struct("confidence", "tokens"))["tokens"].alias("learnt"))
    )
    written = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()])
    return judged.join(matched, "url", "left").select(
        "id", host_of("url").alias("host"), path_of("url").alias("path"), "rule",
        F.coalesce(written, F.when(F.col("learnt").isNotNull(), BLOCK), F.lit(ALLOW)).alias("verdict"),
        "learnt",
    )

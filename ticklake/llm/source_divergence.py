"""How the vocabulary of each source differs from the other sources of its language.

Texts are cut into terms with one table look-up per byte and counted per document.
Counts are added up per source before they are exchanged, and sources are compared by
the terms that occur in them; terms that occur in neither of two sources add the same
to each comparison and are counted, not visited.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.checkpoints import settled
from ticklake.llm.word_bytes import word_table

#: Shares are whole numbers out of so many.
SHARE = 1_000_000_000
#: Terms that a task adds up before it hands them on.
_TERMS_HELD = 1 << 18
_TERM_BYTES = word_table(digits=False)


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, source, term, occurrences, documents), added up over as many texts as fit."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for (lang, source), (occurrences, documents) in held.items():
            yield pd.DataFrame(
                {"lang": lang, "source": source, "term": list(occurrences), "count": list(occurrences.values()), "docs": [documents[t] for t in occurrences]}
            )
        held.clear()

    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            terms = Counter(text.encode("utf-8", "replace").translate(_TERM_BYTES).split())
            occurrences, documents = held.setdefault((lang, source), (Counter(), Counter()))
            occurrences.update(terms)
            documents.update(terms.keys())
        if sum(len(c) for c, _ in held.values()) > _TERMS_HELD:
            yield from rows()
    yield from rows()


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _pair_sums(absent: dict[str, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums over terms of what a term adds to each comparison beyond what an absent term adds.

    ``absent`` holds, by language, the share of an absent term in each source.
    """

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        usual = {lang: divergence(zero[:, None], zero) for lang, zero in absent.items()}
        for frame in frames:
            for lang, at, shares in zip(frame["lang"], frame["at"], frame["shares"]):
                zero, base = absent[lang], usual[lang]
                total = totals.setdefault(lang, np.zeros_like(base))
                all_shares = zero.copy()
                all_shares[at] = shares
                total[at] += divergence(shares[:, None], all_shares) - base[at]
                from_absent = divergence(zero[:, None], shares) - base[:, at]
                from_absent[at] = 0
                total[:, at] += from_absent
        for lang, total in totals.items():
            own, other = np.nonzero(total)
            yield pd.DataFrame({"lang": lang, "own": own, "other": other, "extra": total[own, other]})

    return sums


def _share(count: str, of: str, terms: str) -> str:
    """SQL for one more than the share of ``count`` + 1 in ``of`` + ``terms``; null without terms."""
    whole = f"cast({of} + {terms} as decimal(20, 0))"
    return f"if({terms} > 0, 1 + (cast({count} + 1 as decimal(20, 0)) * {SHARE}) div nullif({whole}, 0), null)"


def audit_sources(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 3, top_terms: int = 200
) -> DataFrame:
    """How far each source lies from the others of its language, and the terms that mark it.

    Returns (lang, source, part, item, value, rank).  In part ``pair`` the item is each
    other source of the language and the value the divergence of the two vocabularies,
    in part ``term`` it is one of the ``top_terms`` terms that the source uses more than
    its language does, with what the term adds to the divergence from the language.
    Higher values rank first, then items in byte order.

    Terms are runs of letters, A-Z in lower case; characters beyond ASCII count as
    letters.  A language keeps the terms of at least ``min_docs`` documents.  All shares
    are whole numbers and exact, smoothed by one occurrence per term.  Nulls in any of
    the three columns count as empty strings, so that a missing language or source is
    one of its own.  Repeated rows count each time, other columns are ignored; an empty
    table gives an empty table.

    The result has a row for every pair of sources of a language; one number for each
    of these pairs must fit a task.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))))
    counted = rows.mapInPandas(_counts, "lang string, source string, term binary, count long, docs long")
    counts = settled(counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    kept = settled(counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_size"))
    used = settled(counts.drop("docs").join(kept, ["lang", "term"]))
    sizes = used.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = settled(
        rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", place.alias("at"), F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("terms", F.lit(0)).alias("terms"), "lang_size")
        .withColumn("absent", F.expr(_share("0", "size", "terms")))
    )
    shares = used.join(groups, ["lang", "source"]).withColumn("p", F.expr(_share("count", "size", "terms")))

    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("at", "p")).alias("held")).select(
        "lang", F.col("held.at").alias("at"), F.col("held.p").alias("shares")
    )
    known = groups.where("terms > 0").select("lang", "at", "absent").orderBy("lang", "at").toPandas()
    absent = {lang: part["absent"].to_numpy(np.int64) for lang, part in known.groupby("lang")}
    extra = by_term.mapInPandas(_pair_sums(absent), "lang string, own int, other int, extra long").groupBy("lang", "own", "other").agg(F.sum("extra").alias("extra"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("at").alias("other"), F.col("absent").alias("q"))
    pairs = (
        groups.withColumnRenamed("at", "own").join(others, "lang").where("own <> other").join(extra, ["lang", "own", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item",
                F.expr("coalesce(terms * (((absent - q) * (absent - q)) div q), 0) + coalesce(extra, 0)").alias("value"))
    )
    marked = shares.withColumn("q", F.expr(_share("in_lang", "lang_size", "terms"))).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(marked.withColumn("rank", rank).where(F.col("rank") <= top_terms))

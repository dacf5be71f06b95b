"""How far the sources of each language differ in the terms they use.

Terms are counted by chunks, the runs of text between white space: chunks are
counted per document, every distinct chunk is split into terms once, and its
terms are joined back to the counts.  A chunk that is a single term needs no
splitting and stands for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clintab.llm.words import BYTE_KEYS, FOLD, SPACED, hash_spans, text_bytes
from clintab.session import scratch_path

#: A language keeps the terms that so many of its documents hold.
LEAST_DOCUMENTS = 10
#: Terms told per source.
TOP_TERMS = 10
#: Runs of ASCII letters and non-ASCII characters.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_IN_TERM = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Bytes of text whose chunks are counted together; bounds the memory of a task.
HELD_BYTES = 12 << 20
_COUNTS = "lang string, chunk string, single boolean, documents bigint, seen array<bigint>, sources map<string, bigint>"


def _starts(changed: np.ndarray) -> np.ndarray:
    """Positions where a sorted run begins, given where neighbours differ."""
    return np.flatnonzero(np.append(True, changed))


def _chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each chunk's terms, and whether they are a single term.

    Chunks go without what surrounds their terms, so that "Word," and "word" are one.
    """
    letters = np.flatnonzero(_IN_TERM[data])
    breaks = (~SPACED[data]).astype(np.int32)
    np.add.at(breaks, bounds[:-1][bounds[:-1] < len(data)], 1)  # texts don't run into each other
    chunk = np.cumsum(breaks, dtype=np.int32)[letters]
    first = _starts(chunk[1:] != chunk[:-1])[: len(letters)]
    stop = np.append(first[1:], len(letters))[: len(letters)]
    start, end = letters[first], letters[stop - 1] + 1
    return start, end, end - start == stop - first


def _combined(held: pa.Table, first: int) -> pa.RecordBatch:
    """Chunk counts of the documents in ``held``, whose keys count up from ``first``."""
    data, bounds = text_bytes(held.column("text"))
    data = FOLD[data]
    start, end, single = _chunks(data, bounds)
    hashes = hash_spans(data, start, end, BYTE_KEYS)
    if not len(hashes):
        return pa.RecordBatch.from_pylist([], pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("single", pa.bool_()), ("documents", pa.int64()), ("seen", pa.list_(pa.int64())), ("sources", pa.map_(pa.string(), pa.int64()))]))
    text = np.searchsorted(bounds, start, "right") - 1

    # Per document: texts stay ascending within a chunk.
    order = np.argsort(hashes, kind="stable")
    h, t = hashes[order], text[order]
    at = _starts((h[1:] != h[:-1]) | (t[1:] != t[:-1]))
    times, h, t, sample = np.diff(np.append(at, len(h))), h[at], t[at], order[at]

    # Per chunk, language and source.
    langs, sources = (held.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
    many = len(sources.dictionary)
    group = np.asarray(langs.indices).astype(np.int64) * many + np.asarray(sources.indices)
    order = np.argsort(np.cumsum(np.append(False, h[1:] != h[:-1])) * (many * len(langs.dictionary)) + group[t], kind="stable")
    h, t, times, sample = h[order], t[order], times[order], sample[order]
    lang, source = group[t] // many, group[t] % many
    turned = (h[1:] != h[:-1]) | (lang[1:] != lang[:-1])
    rows, cells = _starts(turned), _starts(turned | (source[1:] != source[:-1]))
    documents = np.diff(np.append(rows, len(h)))
    few = documents < LEAST_DOCUMENTS
    told = np.repeat(few, documents)
    raw, sample = data.tobytes(), sample[rows]
    return pa.RecordBatch.from_arrays(
        [
            langs.dictionary.take(pa.array(lang[rows])), pa.array([raw[i:j] for i, j in zip(start[sample].tolist(), end[sample].tolist())], pa.binary()).cast(pa.string()),
            pa.array(single[sample]), pa.array(documents),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(documents * few)), pa.int32()), pa.array(first + t[told])),
            pa.MapArray.from_arrays(pa.array(np.append(np.searchsorted(cells, rows), len(cells)), pa.int32()), sources.dictionary.take(pa.array(source[cells])), pa.array(np.add.reduceat(times, cells))),
        ],
        ["lang", "chunk", "single", "documents", "seen", "sources"],
    )


def count_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of ``docs`` (text, lang, source) with their counts, combined over the documents a task holds.

    One chunk can have several rows.  ``single`` tells that it is one term,
    ``documents`` is how many documents of the language hold it, ``seen`` has
    keys of these documents if they are fewer than LEAST_DOCUMENTS, and
    ``sources`` the occurrences in each source.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, size = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            _, bounds = text_bytes(batch.column("text"))
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + HELD_BYTES - size, "right")) - 1)
                held.append(batch.slice(i, j - i))
                size += int(bounds[j] - bounds[i])
                i = j
                if size >= HELD_BYTES or i < batch.num_rows:
                    table = pa.Table.from_batches(held)
                    yield _combined(table, first)
                    first, held, size = first + table.num_rows, [], 0
        if held:
            yield _combined(pa.Table.from_batches(held), first)

    return docs.select("text", "lang", "source").mapInArrow(run, _COUNTS)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the scratch folder, so that it is computed once and its size is known to the planner."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each kept term: lang, source, term, n; sources without the term have no row."""
    counts = _stored(count_chunks(docs), "chunks")
    mixed = counts.where(~F.col("single"))
    split = mixed.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(f"({TERM})"))).alias("term"))
    terms = _stored(split.groupBy("chunk", "term").agg(F.count("*").alias("times")), "split")

    def of_terms(*columns: str) -> DataFrame:
        alone = counts.where("single").select("lang", F.col("chunk").alias("term"), F.lit(1).cast("bigint").alias("times"), *columns)
        return alone.union(mixed.select("chunk", "lang", *columns).join(terms, "chunk").select("lang", "term", "times", *columns))

    # A chunk with enough documents settles its terms; for others with a chance the documents themselves are told apart.
    likely = _stored(
        of_terms("documents").groupBy("lang", "term").agg(F.max("documents").alias("most"), F.sum("documents").alias("all"))
        .where(F.col("all") >= LEAST_DOCUMENTS), "likely",
    )
    unsettled = likely.where(F.col("most") < LEAST_DOCUMENTS).select("lang", "term")
    told = of_terms("seen").join(unsettled, ["lang", "term"]).select("lang", "term", F.explode("seen").alias("document"))
    enough = told.distinct().groupBy("lang", "term").count().where(F.col("count") >= LEAST_DOCUMENTS)
    kept = _stored(likely.where(F.col("most") >= LEAST_DOCUMENTS).select("lang", "term").union(enough.select("lang", "term")), "kept")

    cells = of_terms("sources").join(kept, ["lang", "term"]).select("lang", "term", "times", F.explode("sources").alias("source", "n"))
    return cells.groupBy("lang", "source", "term").agg(F.sum(F.col("n") * F.col("times")).alias("n"))


def _chance(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * n / total) for n up to total, in steps that stay within 64 bits."""
    out = np.zeros_like(n)
    for _ in range(3):
        n = n * 1000
        out, n = out * 1000 + n // total, n % total
    return out + 1


def _differences(rows: DataFrame) -> DataFrame:
    """lang, at, other, item, value of pairs of sources (by position, summed per task) and of candidate terms.

    ``rows`` has for each term its lang, the positions of the sources that use
    it and how often they do, the size of every source and the number of terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "at", "other", "item", "value"]
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = pa.Table.from_batches([batch]).filter(pa.array(np.asarray(langs.indices) == code)).combine_chunks().to_batches()[0]
                size, terms = np.asarray(own.column("sizes")[0].values), own.column("terms")[0].as_py()
                n = np.zeros((own.num_rows, len(size)), np.int64)
                held = np.repeat(np.arange(own.num_rows), np.asarray(own.column("at").value_lengths()))
                n[held, np.asarray(own.column("at").flatten())] = np.asarray(own.column("n").flatten())
                p, q = _chance(n + 2, size + 2 * terms), _chance(n.sum(axis=1, keepdims=True) + 2, size.sum() + 2 * terms)
                total = sums.setdefault(lang, np.zeros((len(size), len(size)), np.int64))
                for a in range(len(size)):
                    total[a] += ((p[:, a : a + 1] - p) ** 2 // (p[:, a : a + 1] + p)).sum(axis=0)
                # Terms that these rows alone don't already push out of a source's top ones; ties stay.
                value = np.where((n > 0) & (p > q), (p - q) ** 2 // (p + q), -1)
                least = np.partition(value, -TOP_TERMS, axis=0)[-TOP_TERMS] if len(value) > TOP_TERMS else 0
                row, at = np.nonzero((value >= least) & (value >= 0))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(row), pa.string()), pa.array(at), pa.nulls(len(row), pa.int64()), own.column("term").take(pa.array(row)), pa.array(value[row, at])], names)
        for lang, total in sums.items():
            a, b = np.nonzero(~np.eye(len(total), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.nulls(len(a), pa.string()), pa.array(total[a, b])], names)

    return rows.select("lang", "term", "at", "n", "sizes", "terms").mapInArrow(run, "lang string, at bigint, other bigint, item string, value bigint")


def audit_sources(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language by their terms: lang, source, part, item, value, rank.

    In part ``pair`` the items are the other sources of the language and the
    value grows with the difference between the two; in part ``term`` they are
    the terms that set the source apart from its language most, TOP_TERMS at most.

    Terms are runs of letters with A-Z lower-cased; those in fewer than
    LEAST_DOCUMENTS documents of the language don't count.  A null text, lang or
    source counts as ''.  Every row is a document of its own, repeated or not,
    doc_ids are not looked at and other columns are ignored.  All sources of a
    language appear, also those without terms.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = _stored(term_counts(docs), "counts")
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    vocabulary = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    # A position for each source of a language, in order of their names.
    groups = _stored(
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left").select(
            "lang", "source", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("bigint").alias("at"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("size", "terms")],
        ), "groups",
    )
    lists = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "size"))), lambda g: g["size"]).alias("sizes"), F.first("terms").alias("terms"))
    used = counts.join(groups.select("lang", "source", "at"), ["lang", "source"]).groupBy("lang", "term").agg(F.collect_list(F.struct("at", "n")).alias("used"))
    found = _stored(_differences(used.join(lists, "lang").select("lang", "term", F.col("used.at").alias("at"), F.col("used.n").alias("n"), "sizes", "terms")), "differences")

    place = groups.select("lang", "at", "source")
    other = place.select("lang", F.col("at").alias("other"), F.col("source").alias("item"))
    sums = found.where(F.col("other").isNotNull()).groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    pairs = place.join(other, "lang").where(F.col("at") != F.col("other")).join(sums, ["lang", "at", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    marked = found.where(F.col("other").isNull()).join(place, ["lang", "at"]).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    ranked = pairs.union(marked).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


# Plain SQL statement of the same result (DuckDB dialect).
SOURCE_DIFFERENCES_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), w AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY lang, term HAVING count(DISTINCT id) >= 10),
v AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
k AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term),
g AS (SELECT DISTINCT lang, source FROM d),
cells AS (
  SELECT g.lang, g.source, kept.term, coalesce(k.n, 0)::HUGEINT AS n, v.v FROM g JOIN kept ON g.lang = kept.lang JOIN v ON g.lang = v.lang
  LEFT JOIN k ON k.lang = g.lang AND k.source = g.source AND k.term = kept.term
), own AS (
  SELECT lang, source, term, n, 1 + (1000000000 * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v) AS p FROM cells
), whole AS (
  SELECT lang, term, 1 + (1000000000 * (n + 2)) // (sum(n) OVER (PARTITION BY lang) + 2 * v) AS q
  FROM (SELECT lang, term, v, sum(n) AS n FROM cells GROUP BY lang, term, v)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN own x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN own y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY a.lang, a.source, b.source
), marked AS (
  SELECT lang, source, term AS item, ((p - q) * (p - q)) // (p + q) AS value FROM own JOIN whole USING (lang, term) WHERE n > 0 AND p > q
), ranked AS (
  SELECT lang, source, 'pair' AS part, item, value, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM pairs
  UNION ALL
  SELECT lang, source, 'term', item, value, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) FROM marked
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM ranked WHERE part = 'pair' OR rank <= 10"""

"""Language of texts by compression.

Each language gets a Zstandard dictionary of raw text in it.  A text is
encoded with every dictionary, and the language whose dictionary makes it
smallest is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clintab.llm.labelled import held_out

FOLDS, HELD_FOLD = 3, 1
#: A dictionary holds about this many excerpts of so many characters, from anywhere in the labelled texts.
EXCERPTS, EXCERPT = 512, 128
#: Excerpts of all dictionaries together, about; with many languages each has fewer, but one at least.
MOST_EXCERPTS = 1 << 17
#: Bytes encoded at once, so that a long text doesn't become its own dictionary.
PIECE = 4096
LEVEL = 6
#: A choice is unsure if the next best language needs less than this share of bytes more.
MARGIN = 0.01
UNKNOWN = "und"
_STEPS = 1 << 30


def _letters(text: Column) -> Column:
    """Lower-cased letters, with one space for whatever lies between them."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Raw text in each language of ``docs`` (doc_id, text, lang), outside the held-out fold.

    Documents are drawn by a hash of their id, and places in them too, so the
    amount is bounded whatever the number and length of texts.
    """
    usable = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & _has_letter(F.col("text")) & ~held_out(F.col("doc_id"), FOLDS, HELD_FOLD))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    each = max(1, min(EXCERPTS, MOST_EXCERPTS // max(1, sizes.count())))
    # Of few texts, each gives several excerpts.  One row per language, less than the dictionaries hold.
    share = sizes.select("lang", F.ceil(F.lit(each) / F.col("texts")).cast("int").alias("times"), (F.lit(each * _STEPS) / F.col("texts")).alias("below"))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS))
    drawn = usable.join(F.broadcast(share), "lang").where(turn < F.col("below")).select(
        "lang", turn.alias("turn"), "doc_id", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time"), _letters(F.col("text")).alias("text")
    )
    start = F.pmod(F.xxhash64("doc_id", "time"), F.greatest(F.lit(1), F.length("text") - EXCERPT + 1)) + 1
    found: dict[str, list[str]] = {}
    for r in drawn.select("lang", "turn", "doc_id", "time", F.col("text").substr(start.cast("int"), F.lit(EXCERPT)).alias("text")).orderBy("lang", "turn", "doc_id", "time", "text").collect():
        found.setdefault(r.lang, []).append(r.text)
    return {lang: " ".join(texts).encode() for lang, texts in found.items()}


def _encoders(raw: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for text in raw.values():
        known = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))
    return out


def predict(docs: DataFrame, raw: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score and unsure for each row of ``docs`` (doc_id, text).

    ``raw`` holds text in each language.  The whole text is encoded.  ``score``
    is the best language's share when every byte more halves a language's
    weight; ``unsure`` rejects choices with a margin under MARGIN.  A text that
    is null or has no letter gets UNKNOWN and score 0, and so does every text
    without any language to choose.  Among equals the first name wins.
    Repeated rows and null doc_ids get a row each; other columns are ignored.
    """
    names = sorted(raw)
    shared = docs.sparkSession.sparkContext.broadcast({name: raw[name] for name in names})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(shared.value)
        for batch in batches:
            choice, score, unsure = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
            for i, text in enumerate(batch.column("text")):
                if encoders and text.is_valid:
                    data = text.as_py().encode()
                    pieces = [data[a : a + PIECE] for a in range(0, len(data), PIECE)]
                    sizes = np.array([sum(len(e.compress(p)) for p in pieces) for e in encoders])
                    best = int(sizes.argmin())
                    others = np.delete(sizes, best)
                    choice[i], score[i] = names[best], 1 / (1 + np.exp2(-np.minimum(others - sizes[best], 1000.0)).sum())
                    unsure[i] = len(others) > 0 and others.min() - sizes[best] < MARGIN * others.min()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(choice, pa.string()), pa.array(score), pa.array(unsure)], ["doc_id", "lang_pred", "score", "unsure"])

    letters = F.when(_has_letter(F.col("text")), _letters(F.col("text")))
    return docs.select("doc_id", letters.alias("text")).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, unsure boolean")


def languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside the held-out fold and predict all: doc_id, held_out, lang_pred, score, unsure."""
    return predict(docs, dictionaries(docs)).select("doc_id", held_out(F.col("doc_id"), FOLDS, HELD_FOLD).alias("held_out"), "lang_pred", "score", "unsure")

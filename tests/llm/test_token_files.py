import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clintab.llm import memo
from clintab.llm.token_files import WordEncoder, token_checksums, token_index, write_tokens
from clintab.session import scratch_path

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _plain(rows):
    tokenizer, start, out = Tokenizer.from_file(FILE), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("rows", [
    [(3, "Hello, wörld's end"), (1, "a b ́c\t\tΣΑΣ ΑΣ"), (2, None), (7, ""), (7, "tie"), (7, "tie"), (None, "no id"),
     (5, "<|endoftext|>x <|EndOfText|> <|startoftext|> it's. O.K.'s a.b A,'t x|y İI ΑΣ ǅ ß%% e\u0301 ª a\u0301.b"), (6, "word " * 200_000), (8, "x" * 5000), (9, " \n "), (10, "é ﬁ 12345 日本語 😀")],
    [(i, c + m) for i, (c, m) in enumerate((c, m) for c in "tThHwWyYjJ" for m in ("\u0308", "\u0331", "\u030a", "\u030c"))],
    [(i, c + m) for i, (c, m) in enumerate((c, m) for c in "TtHhWwYyJj" for m in ("\u0308", "\u0331", "\u030a", "\u030c"))],
    [],
])
def test_ids_equal_the_tokenizer(spark, rows):
    path = scratch_path(spark, "tokens")
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_tokens int")
    with open(FILE, encoding="utf-8") as f:
        write_tokens(docs, path, f.read(), 1)
    got = sorted((tuple(r) for r in token_checksums(spark, path).collect()), key=lambda r: r[1])
    assert got == _plain(rows)
    assert token_index(spark, path).select("start").orderBy("start").collect() == [(r[1],) for r in got]


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError, match="word"):
            WordEncoder(f.read())


def test_memory_of_words_is_bounded(monkeypatch):
    monkeypatch.setattr(memo, "REMEMBERED_BYTES", 2000)
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for i in range(40):
        text = " ".join(f"w{i}x{k}" for k in range(20))
        assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.words.known) <= 120


def test_files_allow_selective_reads(spark):
    path = scratch_path(spark, "tokens")
    rows = spark.range(3000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 400), i -> concat('word', (id * 7 + i * i) % 5000))) as text")
    with open(FILE, encoding="utf-8") as f:
        write_tokens(rows.coalesce(1), path, f.read(), 1)
    kinds = set()
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            about = pq.ParquetFile(os.path.join(path, name)).metadata
            for group in range(about.num_row_groups):
                assert about.row_group(group).total_byte_size < 64 << 20
                for column in (about.row_group(group).column(i) for i in range(about.num_columns)):
                    assert column.has_offset_index and column.has_column_index
                    kinds |= set(column.encodings)
    assert {"RLE_DICTIONARY", "DELTA_BINARY_PACKED"} & kinds

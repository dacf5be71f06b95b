import os

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from clintab.llm.pieces import PieceCoder, decode_pieces, encode_pieces

with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
    MODEL = f.read()
TEXTS = [
    "Hello  world\n a", "", "   x ", "é é ﬁ \t q", "\x00a\r\n\r\nb", "日本語 漢字𠮷 😀😀", "function(x) { return x; }\r\n", None, " ", "\n", "a" * 500 + " b" * 50,
    "internationalisation of the counterrevolutionaries", "x=1;  y==2 " * 40, "Ünïcödé wörds, überall!", "word" * 300,
]


def test_without_dropout_equals_the_library():
    coder, library = PieceCoder(MODEL, 0.0), SentencePieceProcessor(model_proto=MODEL)
    ids, splits = coder.encode(pa.array(TEXTS), np.zeros(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        assert ids[splits[i] : splits[i + 1]].tolist() == library.encode(text or ""), text


def test_each_occurrence_has_its_own_dropout():
    word, n = " international", 4000
    ids, splits = PieceCoder(MODEL, 0.1).encode(pa.array([word[1:] + word * (n - 1)] * 2), np.array([5, 6]))
    coder = SentencePieceProcessor(model_proto=MODEL)
    seen = [[], []]
    for text in (0, 1):
        for i in ids[splits[text] : splits[text + 1]].tolist():
            piece = coder.id_to_piece(i)
            seen[text] += [piece] if piece.startswith("▁") else []
            seen[text][-1] += "" if piece.startswith("▁") else "|" + piece
    assert len(seen[0]) == len(seen[1]) == n and seen[0] != seen[1]
    assert len(set(seen[0])) > 20
    library = ["|".join(coder.encode(word[1:], out_type=str, enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(n)]
    for form in set(library):
        assert abs(seen[0].count(form) - library.count(form)) < 0.05 * n, form


def test_remembered_words_equal_fresh_ones():
    text = pa.array(["the internationalisation of   many words, x=1; " * 300])
    for dropout in (0.3, 1.0):
        one, other = PieceCoder(MODEL, dropout, 4), PieceCoder(MODEL, dropout, 4)
        one._outcomes = lambda words, sizes, keys: keys  # every occurrence is merged afresh
        assert one.encode(text, np.array([7]))[0].tolist() == other.encode(text, np.array([7]))[0].tolist()


def test_dropout_varies_and_decodes_exactly(spark):
    texts = [*TEXTS, "▁ literal ▁mark", "z" * 200_000, "many words " * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)] * 2, "doc_id long, text string, ids int")
    found = {}
    for seed in (1, 2, 1):
        rows = encode_pieces(docs, MODEL, 0.2, seed).collect()
        assert len(rows) == len(texts) + 2 and all(r.exact and r.n_tokens == len(r.ids) for r in rows)
        found.setdefault(seed, []).append(sorted((str(r.doc_id), r.ids) for r in rows))
    assert found[1][0] == found[1][1] != found[2][0]
    back = {r.doc_id: r.text for r in decode_pieces(encode_pieces(docs, MODEL, 0.2, 3), MODEL).collect()}
    assert all(back[i] == (t or "") for i, t in enumerate(texts))
    assert encode_pieces(docs.where("false"), MODEL).count() == 0

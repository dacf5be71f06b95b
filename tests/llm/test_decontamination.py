import hashlib
import re

from clintab.llm.decontamination import find_benchmark_passages


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _plain(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = _words(text), set(), set()
        for item_id, item in items:
            v = _words(item)
            for i in range(max(1, len(v) - 12) if v else 0):
                x = v[i : i + 13]
                at = [p for p in range(len(w) - len(x) + 1) if w[p : p + len(x)] == x]
                for p in at:
                    hit |= set(range(p, p + len(x)))
                    found.add(str(item_id))
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), sha, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


def test_equals_a_plain_search(spark):
    # Invented texts around numbered words.
    say = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    items = [(1, say(0, 40)), (2, "Short One"), (3, None), (4, ""), (10, say(100, 113)), (11, say(100, 113)), (12, "é"), (13, "a " * 20)]
    docs = [
        (1, say(5, 18)), (2, say(5, 17)), (3, "x " * 300 + say(5, 18)), (4, None), (5, ""), (6, "the short, one!"),
        (7, say(0, 10) + " ! " + say(10, 50).upper()), (7, say(0, 10)), (None, say(90, 120)), (9, say(100, 113)), (9, say(100, 113)),
        (10, "a " * 500), (11, "É é ÉÉ é"), (12, "z" * 3_000_000 + " short one"), (13, "... --- ..."), (14, say(0, 14) + " q " + say(3, 17)),
    ]
    got = find_benchmark_passages(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _plain(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, items).count() == 0
    one = find_benchmark_passages(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items).first()
    assert (one.n_words, one.n_hit, one.contaminated) == (2, 0, False)

"""Merge-round encoding, hash-tree manifests and whitening against plain versions on small made-up rows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netlens.llm import byte_bpe, jobs, merkle_manifest, whitening
from netlens.llm.merge_rounds import MergeRounds, decode_documents, encode_documents
from netlens.llm.pieces import pieces

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def vocabulary() -> bytes:
    with open(jobs.tokenizer_path("byte_bpe_50k.json"), "rb") as file:
        return file.read()


def odd_texts() -> list[str]:
    some = random.Random(3)
    texts = ["", " ", "\n\n ", "a<|endoftext|> b <|endoftext|><|endoftext|>", "<|endoftext|", "I'll 'tis we've", "é é \U0001f469‍\U0001f4bb \x1c\x85　x"]
    texts += ["".join(some.choice("aab  \n\t'stre12 .,é你　") for _ in range(some.randint(0, 80))) for _ in range(500)]
    # Words longer than any token, with runs of one letter.
    texts += ["".join(some.choice(letters) for _ in range(some.randint(100, 900))) for letters in ("ab", "aetnhio", "ÃÂ", "a") for _ in range(20)]
    return texts + ["ÃÂ" * 300 + "x" * 777 + "a" * 300]


def test_merge_rounds_equal_library():
    texts, own = odd_texts(), MergeRounds(vocabulary())
    library = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in own.encode(texts)] == ids
    assert [own.decode(x) for x in ids] == [library.decode(x, skip_special_tokens=False) for x in ids] == texts
    assert own.decode(ids[6][:1] + [own.byte_ids[0xC3]]) == texts[6][:1] + "�"


def test_long_text_in_parts():
    text = " ".join(odd_texts()) * 12
    assert len(list(pieces(text))) > 3
    assert "".join(pieces(text, 1000)) == text and list(pieces("", 5)) == [""] and list(pieces("x" * 99, 5)) == ["x" * 99]
    own = MergeRounds(vocabulary())
    assert own.encode([text])[0].tolist() == Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    with open(jobs.tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.codec(file.read())
    whole = ranks.tokenizer.encode(text, add_special_tokens=False)
    (ids, places), = ranks.encode_with_offsets([text])
    assert ids.tolist() == whole.ids == ranks.encode([text])[0].tolist() and [*map(tuple, places.tolist())] == whole.offsets
    assert ranks.decode(ids).decode() == text


def test_documents_in_merge_rounds(spark):
    rows = [(1, "Hello <|endoftext|> world", "x"), (2, None, None), (3, "", "y"), (1, "Hello <|endoftext|> world", "x"), (None, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    path = jobs.tokenizer_path("byte_bpe_50k.json")
    encoded = encode_documents(docs, path)
    assert sorted((str(r["doc_id"]), r["text"]) for r in decode_documents(encoded, path).collect()) == sorted((str(i), t or "") for i, t, _ in rows)
    digests = {r["doc_id"]: r for r in jobs.merge_rounds.encoding_digests(docs, path).collect()}
    ids = Tokenizer.from_file(path).encode(rows[0][1], add_special_tokens=False).ids
    assert digests[1]["n_tokens"] == len(ids) and digests[1]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert digests[1]["decoded_sha256"] == hashlib.sha256(rows[0][1].encode()).hexdigest() and digests[2]["n_tokens"] == 0
    assert encode_documents(docs.limit(0), path).count() == 0


def sha(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over nodes in runs of 16, and the siblings on the way up from each."""
    at, steps = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 16
            steps[i].append((nodes[start:place], nodes[place + 1 : start + 16]))
            at[i] = place // 16
        nodes = [sha(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], steps


def plain_manifest(rows: list[dict], change) -> list[tuple]:
    leaf = lambda row: sha("-" if row[k] is None else f"{len(str(row[k]).encode())}:{row[k]}" for k in FIELDS)
    groups: dict[str | None, list[dict]] = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        own = sorted(groups[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees.append((own, *plain_tree(list(map(leaf, own)))))
    root, upper = plain_tree([tree[1] for tree in trees])
    found = []
    for (own, subroot, ways), above in zip(trees, upper, strict=True):
        for row, way in zip(own, ways, strict=True):
            node = leaf(change(row))
            for left, right in way + above:
                node = sha([*left, node, *right])
            found.append((row["doc_id"], leaf(row), subroot, root, sha(x for left, right in way + above for x in left + right), node))
    return sorted(found, key=str)


def test_manifest_equals_plain_tree(spark):
    rows = [{"doc_id": i, "source": ["hot", None, "", "é", "z"][i % 7 % 5], "lang": None if i % 3 else "en", "n_chars": i, "text": None if i % 11 == 0 else f"Text {i} É"} for i in range(600)]
    rows += [{"doc_id": 5000 + i, "source": f"s{i}", "lang": "de", "n_chars": None, "text": ""} for i in range(20)]
    rows += [rows[3], rows[3], {**rows[3], "text": "Other"}, {**rows[4], "doc_id": None}]
    docs = spark.createDataFrame([(*(row[k] for k in FIELDS), "x") for row in rows], "doc_id bigint, source string, lang string, n_chars bigint, text string, node string").repartition(7)
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    change = lambda row: row if row["doc_id"] is None or row["doc_id"] % 5 or row["text"] is None else {**row, "text": row["text"] + "!"}
    # Blocks of one level, so that a few hundred rows already need several layers.
    out = merkle_manifest.dataset_manifest(docs, FIELDS, found={"text": changed}, height=1).collect()
    assert sorted((tuple(r)[:5] + (r["version"][-1],) for r in out), key=str) == plain_manifest(rows, change)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(7, None, None, None, None)], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    row, = merkle_manifest.dataset_manifest(docs, FIELDS).collect()
    assert row["root"] == row["leaf"] == row["subroot"] == sha(["1:7", "-", "-", "-", "-"]) and row["version"] == [row["leaf"]]
    assert merkle_manifest.dataset_manifest(docs.limit(0), FIELDS).count() == 0


def test_components_of_close_and_equal_eigenvalues():
    some = np.random.default_rng(5)
    turn = np.linalg.qr(some.normal(size=(40, 40)))[0].astype(np.longdouble)
    for values in (np.arange(40) + 1.0, 1 + 1e-9 * np.arange(40), np.repeat([3.0, 2.0, 0.0, 1.0], 10), 10.0 ** -np.arange(40), np.zeros(40)):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.principal_components(matrix)
        assert np.abs(found - np.sort(values)[::-1]).max() < 2e-15 * max(values.max(), 1)
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15 and np.abs(matrix @ vectors - vectors * found).max() < 1e-15


def test_whitening_equals_numpy(spark):
    some = np.random.default_rng(6)
    good = [(i, v.tolist(), "x") for i, v in enumerate(some.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0] + 3)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, None), (904, [1.0], "x"), (905, [], "x"), (906, [1e300] * 6, "x")]
    rows = spark.createDataFrame(good + odd + good[:2], "vec_id bigint, embedding array<double>, whitened string")
    model = whitening.Whitening(rows, components=6)
    x = np.floor(64 * np.array([v for _, v, _ in good + good[:2]])).astype(np.int64) + 1_000_000
    n, away = len(x), x - x.sum(0) / len(x)
    values, turn = np.linalg.eigh(away.T @ away / n)
    expected = away @ turn[:, :0:-1] / np.sqrt(values[:0:-1])
    found = sorted(model.apply(rows).collect())
    order = np.argsort([i for i, _, _ in good + good[:2]], kind="stable")
    assert model.n == n == len(found) and model.identity_error < 1e-9 and np.allclose(model.shares, values[::-1] / values.sum(), atol=1e-12)
    assert [r["deviation"] for r in found] == ((n * x - x.sum(0)) ** 2).sum(1)[order].tolist()
    # The last entry never varies, so its component has no variance.
    assert all(r["whitened"][5] is None for r in found)
    got = np.array([r["whitened"][:5] for r in found])
    assert np.allclose(got * np.sign((got * expected[order]).sum(0)), expected[order], atol=1e-8)


def test_whitening_of_few_and_large_vectors(spark):
    kind = "vec_id bigint, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        table = spark.createDataFrame(rows, kind)
        out = whitening.Whitening(table).apply(table).collect()
        assert len(out) == sum(v is not None for _, v in rows) and all(r["whitened"] == [None, None] and r["deviation"] == 0 for r in out)
    table = spark.createDataFrame([(1, [1e11, 0.0]), (2, [-1e11, 0.0]), (3, [0.0, 0.5])], kind)
    out = sorted(whitening.Whitening(table).apply(table).collect())
    assert [r["deviation"] for r in out] == [None, None, 64**2]
    assert whitening.exact_product(np.array([[1 << 40]]), np.array([[1 << 40]]))[0, 0] == 1 << 80


def test_fixed_point_rounds_down():
    assert whitening.fixed_point(pa.array([[0.01, -0.01], [1.0, -1.0]])).tolist() == [[1_000_000, 999_999], [1_000_064, 999_936]]

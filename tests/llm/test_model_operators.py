"""Vector codes, token alignment and language-model scores against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import alignment, compression, likelihood
from ferry.llm.attention import Network, windows

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def _plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codebooks and nearest entries by comparing every part with every entry."""
    ids = sorted(vectors)
    width = -(-max(map(len, vectors.values())) // parts)
    whole = np.array([[math.floor(256 * np.float32(x)) for x in vectors[i]] + [0] * (parts * width - len(vectors[i])) for i in ids])
    points = whole.reshape(len(ids), parts, width).transpose(1, 0, 2)
    books = points[:, :entries].copy()
    near = lambda: ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3).argmin(axis=2)
    for _ in range(rounds):
        nearest = near()
        for part in range(parts):
            for entry in set(nearest[part].tolist()):
                some = points[part][nearest[part] == entry]
                books[part, entry] = some.sum(axis=0) // len(some)
    nearest = near()
    errors = ((points - books[np.arange(parts)[:, None], nearest]) ** 2).sum(axis=(0, 2))
    return {i: ("".join(f"{x:02x}" for x in nearest[:, row]), int(errors[row])) for row, i in enumerate(ids)}, books


@pytest.mark.parametrize("n, entries", [(1, 4), (7, 4), (300, 64)])
def test_codes_equal_a_comparison_of_all_parts_with_all_entries(spark, n, entries):
    random = np.random.default_rng(n)
    vectors = {int(i) * 3: random.integers(-40, 40, 8).astype(float) / 64 for i in range(n)}
    rows = [(i, v.tolist(), i % 2, "old") for i, v in vectors.items()]
    rows += [(900, None, 1, ""), (901, [1.0, None] * 4, 1, ""), (902, [float("nan")] * 8, 1, ""), (903, [float("inf")] * 8, 1, "")]
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    codes = compression.fit(df, parts=4, entries=entries)
    plain, books = _plain_codes({i: v.tolist() for i, v in vectors.items()}, 4, entries, 2)
    assert (codes.codebooks == books).all()
    assert {r.vec_id: (r.code, r.error) for r in compression.encode(df, codes).collect()} == plain


def test_tree_assignment_gives_ties_to_the_lower_entry():
    points = np.zeros((2, 50, 3), np.int64)
    books = np.zeros((2, 5, 3), np.int64)
    books[:, 0] = 9
    assert (compression.assign(points, books).codes == 1).all()


def test_vector_codes_of_an_empty_table_and_of_repeated_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert compression.encode(empty, compression.fit(empty)).count() == 0
    twice = spark.createDataFrame([(1, [0.5, 1.0], 1, "")] * 2 + [(2, [0.0, 0.0], None, "")], VECTORS)
    codes = compression.fit(twice, parts=2, entries=1)
    assert codes.codebooks.ravel().tolist() == [2 * 128 // 3, 2 * 256 // 3]
    assert compression.encode(twice, codes).count() == 3


def test_a_component_too_large_for_exact_sums_is_refused(spark):
    df = spark.createDataFrame([(1, [1e30], 1, "")], VECTORS)
    with pytest.raises(Exception, match="beyond"):
        compression.fit(df)


# ------------------------------------------------------------------ alignment

TEXTS = [
    "The quick brown fox", "the  quick\tbrown\n\nfox ", " leading", "naïve café – 東京 🙂", "<|endoftext|> </s> <s>", "a▁b", "", None,
    "don't stop", "x" * 5000, "The quick brown fox", "1,234.5 + 6 = ??", "tab\t x", "  spaced  out",
]


def _plain_alignment(texts: list[str | None]):
    """Tokens of whole texts, joined group by group while walking along both lists."""
    folder = os.environ["TOKENIZER_DIR"]
    encode_a, a_bytes = alignment.byte_level_tokens(os.path.join(folder, alignment.BYTE_LEVEL))
    encode_b, b_bytes = alignment.piece_tokens(os.path.join(folder, alignment.PIECES))
    found, pairs = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = encode_a([" " + (text or "")])[0], encode_b([text or ""])[0]
        groups, links = [], []
        if text and b"".join(a_bytes[i] for i in a) == whole == b"".join(b_bytes[i] for i in b):
            a_end = b_end = i = j = 0
            a_group, b_group = [], []
            while i < len(a) or j < len(b) or a_group:
                if a_group and b_group and a_end == b_end:
                    groups.append(f"{','.join(a_group)}|{','.join(b_group)}")
                    links.append((int(a_group[-1]), int(b_group[-1])))
                    a_group, b_group = [], []
                elif a_end <= b_end:
                    a_end, i = a_end + len(a_bytes[a[i]]), i + 1
                    a_group.append(str(a[i - 1]))
                else:
                    b_end, j = b_end + len(b_bytes[b[j]]), j + 1
                    b_group.append(str(b[j - 1]))
        else:
            a, b = [], []
        pairs.update(links)
        found.append((len(a), len(b), groups, links))
    highest = Counter()
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(pairs[x] == highest[x[1]] for x in links), sum(pairs[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in found
    ]


def test_alignment_equals_a_walk_along_whole_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n_a long, text string").withColumnRenamed("n_a", "id").withColumn("links", F.lit("mine"))
    rows = alignment.align_texts(docs.repartition(3)).orderBy("id").collect()
    found = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows]
    assert found == _plain_alignment(TEXTS)


def test_word_ends_are_linked_in_every_stretch():
    aligner = alignment.Aligner(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_LEVEL, alignment.PIECES)))
    one, two, both, none = aligner.texts(["harbour", "boats", "harbour boats", ""])
    assert both == (one.n_a + two.n_a, one.n_b + two.n_b, one.n_groups + two.n_groups, f"{one.groups};{two.groups}", one.links + two.links)
    assert none == (0, 0, 0, "", b"") and len(one.links) == 4 * one.n_groups == 4 * len(one.groups.split(";"))


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_texts(spark.createDataFrame([], "id long, text string")).count() == 0


# ------------------------------------------------------------------ likelihood


def test_windows_predict_every_token_once():
    texts = [np.arange(n) for n in (0, 1, 31, 32, 33, 200)]
    ids, owner, predicted = windows(texts, 999)
    for number, text in enumerate(texts):
        wanted = ids[:, 2:][owner == number][predicted[owner == number]]
        assert wanted.tolist() == [*text.tolist(), 999]
    inside = ids[-2]
    assert (np.diff(inside[:10]) == 1).all()


def _small_network() -> tuple[Network, np.ndarray, np.ndarray]:
    random = np.random.default_rng(3)
    network = Network(random.integers(0, 9, (21, 21)), width=4, hidden=6, window=32)
    network.weights = {name: x.astype(float) + random.standard_normal(x.shape) * 0.2 for name, x in network.weights.items()}
    network.class_bias, network.member_bias = network.class_bias.astype(float), network.member_bias.astype(float)
    ids, _, predicted = windows([random.integers(0, 20, 50), random.integers(0, 20, 5)], 20)
    return network, ids, predicted


def test_probabilities_of_the_next_token_add_up_to_one_and_ignore_what_follows():
    network, ids, _ = _small_network()
    last = np.zeros((1, 32), bool)
    last[0, 20] = True
    total = 0.0
    for token in range(21):
        changed = ids[:1].copy()
        changed[0, 22] = token
        found = network.run(changed, last)[0][0, 20]
        changed[0, 23:] = 0
        assert network.run(changed, last)[0][0, 20] == pytest.approx(found)
        total += math.exp(found)
    assert total == pytest.approx(1, abs=1e-4)


def test_very_large_weights_give_finite_probabilities_and_gradients():
    network, ids, predicted = _small_network()
    network.weights = {name: x * 1000 for name, x in network.weights.items()}
    found, gradients = network.run(ids, predicted, learn=True)
    assert np.isfinite(found).all() and (found <= 0).all() and all(np.isfinite(x).all() for x in gradients.values())


def test_gradients_equal_differences():
    network, ids, predicted = _small_network()
    _, gradients = network.run(ids, predicted, learn=True)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        values = []
        for step in (1e-3, -2e-3):
            network.weights[name][at] += step
            values.append(network.run(ids, predicted)[0].sum() / predicted.sum())
        network.weights[name][at] += 1e-3
        assert gradient[at] == pytest.approx((values[0] - values[1]) / 2e-3, rel=0.02), name


def test_scores_equal_plain_word_counts_and_training_lowers_the_surprise_of_new_texts(spark):
    # Made-up texts: every sentence repeats one of two word orders, which single words do not tell.
    ones, others = ["one two three four five six", "six five four three two one"], ["seven Eight nine", None, "", "Éa éa"]
    texts = ones * 150 + others
    docs = spark.createDataFrame([(i, t, i % 5 != 1, 1.5) for i, t in enumerate(texts)], "id long, text string, learn boolean, score double")
    rows = {r.id: r for r in likelihood.score_texts(docs.repartition(3), F.col("learn")).collect()}
    split = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(word for i, words in enumerate(split) if i % 5 != 1 for word in words)
    total = counts.total()
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert rows[i].base_score == pytest.approx(base)
    held = [i for i in range(300) if i % 5 == 1]
    assert sum(rows[i].score for i in held) > sum(rows[i].base_score for i in held)


def test_scores_without_training_texts_and_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    rows = {r.id: r for r in likelihood.score_texts(docs, F.lit(False)).collect()}
    assert (rows[1].n_tokens, rows[1].n_known, rows[1].train_tokens) == (3, 0, 0)
    assert rows[1].score < rows[2].score < 0
    assert likelihood.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_training_takes_every_window_however_large_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "SMALL", 1)
    texts = [np.full(20, i % 200) for i in range(1600)]
    rows = [(i, text.astype("<u2").tobytes()) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "_row long, _ids binary")
    start = Network(likelihood._pairs(docs, 200)).weights["token"]
    changed = (likelihood.learn(docs, 200).weights["token"] != start).any(axis=1)
    assert changed.all()

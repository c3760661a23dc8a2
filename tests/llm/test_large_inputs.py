"""What must not change with the size of a corpus or of a batch."""

import time

import numpy as np

from coinscope.llm import repeats
from coinscope.llm.labelled import labelled_sample
from coinscope.llm.toxicity import train


def test_a_block_costs_the_same_in_a_large_corpus():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 50_000, np.uint64))

    def spent(blocks):
        begin = time.perf_counter()
        sent = repeats._by_bucket(1, 0, blocks, keys, None)
        assert np.array_equal(np.concatenate([np.frombuffer(k.as_py(), np.uint64) for k in sent.column("keys")]), keys)
        return time.perf_counter() - begin

    spent(100_000)
    assert min(spent(2_500_000) for _ in range(3)) < 3 * min(spent(100_000) for _ in range(3))


def test_buckets_share_all_keys_between_them():
    keys = np.array([0, 1, 1 << 63, (1 << 64) - 1], np.uint64)
    assert [x.tolist() for x in repeats._runs(keys, 1)] == [[0], [0]]
    assert [x.tolist() for x in repeats._runs(keys, 2)] == [[0, 1], [0, 2]]
    assert [x.tolist() for x in repeats._runs(keys, 3)] == [[0, 2, 3], [0, 2, 3]]
    assert [x.tolist() for x in repeats._runs(keys[:0], 5)] == [[], []]


def test_a_text_scores_the_same_alone_and_among_others():
    """The insults are made up for the test."""
    rng = np.random.default_rng(2)
    calm = [" ".join(rng.choice(["sun", "rain", "tree", "house", "river"], 30)) for _ in range(40)]
    rude = [f"{t} you gronky snorfel" for t in calm]
    model = train(calm + rude, np.repeat([0, 1], 40), rounds=20)
    model.weights = model.weights.astype(np.float32)
    texts = [t.encode() for t in (calm + rude) * 60]
    together = model.score(texts)
    assert np.allclose(together[-40:], [model.score([t])[0] for t in texts[-40:]], rtol=0, atol=1e-10)


def test_samples_do_not_mind_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", 9, 9), (2, "b", 9, 9)], "doc_id long, text string, label int, picked_id int")
    labels = spark.createDataFrame([(1, 1, "x"), (2, None, "x")], "doc_id long, toxic int, text string")
    got = labelled_sample(docs, labels, "toxic", labels["doc_id"] > 0, 10).collect()
    assert [tuple(r) for r in got] == [("a", 1)]

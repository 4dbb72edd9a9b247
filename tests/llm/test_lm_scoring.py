"""Test context mixing with probability invariants and held-out text, and its unigram baseline with reference counts."""

import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import udf, xxhash64

from allotment.llm import (
    context_mixing,
    lm_scoring,
    phrase_exchange,
    unigram,
    word_contexts,
)
from allotment.llm.context_mixing import (
    CELLS,
    Mixers,
    SparseContextTables,
    EncodedTexts,
)
from allotment.llm.phrase_exchange import ShuffleRoute
from allotment.llm.word_contexts import Phrases, MergedPhraseCounts, compute_word_keys
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Doc,
    TextGenerator,
    make_edge_case_df,
    words,
)

HELD_OUT_IDS = [n for n in range(1_000, 1_200) if zlib.crc32(str(n).encode()) % 10 == 0]


@pytest.fixture(scope="module")
def corpus() -> list[Doc]:
    gen = TextGenerator(1)
    normal = gen.text(300)
    scrambled = "".join(gen.random.sample(normal, len(normal)))
    docs = [
        Doc(n, text)
        for n, text in enumerate([gen.text(200) for _ in range(300)] + EDGE_CASE_TEXTS)
    ]
    return [
        *docs,
        Doc(HELD_OUT_IDS[0], normal),
        Doc(HELD_OUT_IDS[1], scrambled),
        Doc(HELD_OUT_IDS[2], normal.upper() + " \n"),
    ]


@pytest.fixture(scope="module")
def scores(spark, corpus):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            unigram, "MAX_COMMON_WORDS", 500
        )  # Ensure this small corpus also has rare words
        return {
            row.doc_id: row
            for row in lm_scoring.score_documents(
                make_edge_case_df(spark, corpus)
            ).collect()
        }


def test_unigram_baseline_matches_reference_counts(corpus, scores):
    tokens = {
        doc.doc_id: [word.encode().lower() for word in words(doc.text)] + [None]
        for doc in corpus
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in tokens}
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if not held_out[doc_id]
        for token in doc_tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert scores.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        row = scores[doc_id]
        assert row[1:5] == (
            held_out[doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in doc_tokens)
        )


def test_held_out_text_has_lower_bits_per_byte_than_scrambled_text(scores):
    normal, scrambled, uppercased = (scores[doc_id] for doc_id in HELD_OUT_IDS[:3])
    assert normal.bits_per_byte < 2 < 3.5 < scrambled.bits_per_byte
    assert normal.score > 1.15 * normal.base_score
    assert uppercased.score == pytest.approx(normal.score)
    assert all(-math.inf < row.score < 0 for row in scores.values())


def test_training_and_held_out_documents_have_similar_bits_per_byte(scores):
    bits_per_byte = [
        [scores[n].bits_per_byte for n in range(300) if scores[n].held_out == fold]
        for fold in (False, True)
    ]
    assert np.median(bits_per_byte[0]) == pytest.approx(
        np.median(bits_per_byte[1]), rel=0.03
    )


def test_multi_hop_shuffle_in_waves_preserves_scores_and_drops_temp_tables(
    spark, corpus, monkeypatch, scratch_tables
):
    def collect_scores():
        return dict(lm_scoring.score_documents(df).select("doc_id", "score").collect())

    df = make_edge_case_df(spark, corpus[:40], repeats=False)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 10_000)
    single_hop_scores = collect_scores()
    monkeypatch.setattr(phrase_exchange, "MAX_FAN", 2)
    monkeypatch.setattr(phrase_exchange, "WAVE_SHARDS", 1)
    assert collect_scores() == single_hop_scores
    assert scratch_tables() == 2  # Only the two result tables remain


def test_texts_are_scanned_only_to_size_and_fill_blocks(spark, corpus):
    read_count = spark.sparkContext.accumulator(0)

    @udf
    def count_reads(text):
        read_count.add(1)
        return text

    df = spark.createDataFrame(
        [(doc.doc_id, doc.text) for doc in corpus[:20]], "doc_id BIGINT, text STRING"
    )
    assert (
        lm_scoring.score_documents(
            df.coalesce(1).withColumn("text", count_reads("text"))
        ).count()
        == 20
    )
    assert read_count.value == 2 * 20


@pytest.mark.parametrize("blocks", [2, 273, 513, 27_300, 50_000_000])
def test_key_routes_to_same_shard_from_any_block_with_bounded_fan_out(blocks):
    route = ShuffleRoute.for_blocks(blocks)
    key = 0x9E3779B97F4A7C15
    assert (
        route.fan <= phrase_exchange.MAX_FAN and blocks <= route.shards <= 1.1 * blocks
    )
    for partition in (0, blocks // 3, blocks - 1):
        for hop in range(route.hops):
            (digit,) = route.deal(hop)(np.array([key], np.uint64)).tolist()
            (partition,) = route.send(partition, hop, [(digit, b"")])["asked"]
        assert partition == key % route.shards


def test_initial_mixer_is_tuned_on_all_training_documents(spark, monkeypatch):
    class TuningComplete(Exception):
        pass

    def stop_after_tuning(*args, tune=lm_scoring._tuned_mixer):
        raise TuningComplete(tune(*args))

    def tune_weights(texts):
        with pytest.raises(TuningComplete) as exc_info:
            lm_scoring.score_documents(
                make_edge_case_df(spark, list(map(Doc, ids, texts)), repeats=False)
            )
        return exc_info.value.args[0].weights

    monkeypatch.setattr(lm_scoring, "_tuned_mixer", stop_after_tuning)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 20_000)
    train_df = spark.range(1_400).toDF("doc_id").filter(~lm_scoring.is_held_out(10))
    ids = [row.doc_id for row in train_df.orderBy(xxhash64("doc_id")).collect()]
    gen = TextGenerator(5)
    texts = [gen.text(5) for _ in ids]
    # Reversing the last texts leaves all counts unchanged, so the weights differ only if tuning uses those texts.
    assert not np.array_equal(
        tune_weights(texts), tune_weights(texts[:-100] + texts[:-101:-1])
    )


TRAINING_TEXT = TextGenerator(2).text(5_000).encode()
NIBBLE_CODE = context_mixing.build_nibble_code(
    np.bincount(list(TRAINING_TEXT), minlength=256)
)


def get_first_requester_responses(requests, route, hop=1):
    """Yield the responses for the first requester, given each requester's requests keyed by routing digit."""
    for digit in requests[0]:
        merged = MergedPhraseCounts(
            [by_digit[digit] for by_digit in requests if digit in by_digit]
        )
        if hop == route.hops:
            yield merged.answers()[0]
        else:
            responses = get_first_requester_responses(
                [dict(merged.pass_on(route.deal(hop)))], route, hop + 1
            )
            yield merged.pass_back(route.deal(hop), list(responses))[0]


def train_and_look_up_odds(
    texts, tables, route=ShuffleRoute(1, 1), hot_words=(), is_training=False
):
    hot_keys = compute_word_keys(hot_words, NIBBLE_CODE)
    phrases, train_phrases = (
        Phrases(t, hot_keys, route.deal(0))
        for t in (texts, EncodedTexts([TRAINING_TEXT], NIBBLE_CODE))
    )
    requests = [
        dict(phrases.questions(is_training)),
        {} if is_training else dict(train_phrases.questions(True)),
    ]
    return texts.look_up(
        tables, phrases.odds(list(get_first_requester_responses(requests, route)))
    )


def build_trained_tables(leave_one_out=False):
    counts = np.zeros(CELLS, np.uint32)
    EncodedTexts([TRAINING_TEXT], NIBBLE_CODE).count_into(counts)
    slots = np.flatnonzero(counts.reshape(-1, 16).any(axis=1))
    return SparseContextTables(
        slots,
        context_mixing.nibble_log_odds(counts.reshape(-1, 16)[slots], leave_one_out),
    )


@pytest.fixture(scope="module")
def code_lengths():
    tables = build_trained_tables()

    def compute(*texts):
        return context_mixing.compute_code_lengths(
            Mixers.untrained(),
            train_and_look_up_odds(EncodedTexts(texts, NIBBLE_CODE), tables),
        )

    return compute


def reference_contexts(text):
    codewords = NIBBLE_CODE.view(np.uint8).reshape(256, 4).tolist()
    history = (16,) * 5
    prev_word = ()
    word = ()
    for nibble in (
        nibble for byte in text + b"\n" for nibble in codewords[byte] if nibble != 0xFF
    ):
        yield list(
            enumerate([history[2:], history, word, (prev_word, word)])
        ), nibble & 15
        history = (*history[1:], min(nibble, 16))
        word = (*word, nibble)
        if nibble >= 16:
            prev_word, word = word, ()


@pytest.fixture(scope="module")
def plain_counts():
    counts = defaultdict(lambda: np.zeros(16))
    for contexts, value in reference_contexts(TRAINING_TEXT):
        for context in contexts:
            counts[context][value] += 1
    return counts


@pytest.mark.parametrize("is_training", [False, True])
@pytest.mark.parametrize(
    "route, busy_words",
    [(ShuffleRoute(1, 1), []), (ShuffleRoute(7, 2), TRAINING_TEXT.split()[:50])],
)
def test_context_counts_do_not_collide(
    monkeypatch, plain_counts, route, busy_words, is_training
):
    monkeypatch.setattr(word_contexts, "_MAX_COUNT", 5)
    monkeypatch.setattr(context_mixing, "_PART_NIBBLES", 1_000)
    held_out = [
        TextGenerator(2).text(500).encode(),
        b"",
        TextGenerator(3).text(300).encode(),
        "a é 東京 a".encode(),
    ]
    texts = EncodedTexts(
        raw_texts := [TRAINING_TEXT] if is_training else held_out, NIBBLE_CODE
    )
    parts = list(
        train_and_look_up_odds(
            texts, build_trained_tables(is_training), route, busy_words, is_training
        )
    )
    assert is_training or len(parts) > 1
    odds = np.concatenate([part.odds for part in parts]).view(np.uint32)
    for text, start, length in zip(raw_texts, texts.starts, texts.lengths):
        contexts, values = zip(*reference_contexts(text))
        counts = np.array(
            [
                [plain_counts[context] for context in nibble_contexts]
                for nibble_contexts in contexts
            ]
        )
        slots = context_mixing.nibble_log_odds(counts, is_training).reshape(
            length, 4, 16
        )
        assert np.array_equal(
            odds[start : start + length], slots[np.arange(length), :, values]
        )


def test_phrases_after_hot_word_are_spread_across_shards():
    def max_shard_fraction(hot_words):
        phrases = Phrases(
            texts,
            compute_word_keys(hot_words, NIBBLE_CODE),
            ShuffleRoute(64, 1).deal(0),
        )
        sizes = [
            np.frombuffer(zstandard.decompress(request), np.uint32, 1)[0]
            for _, request in phrases.questions(True)
        ]
        return max(sizes) / sum(sizes)

    # Skewed input: a third of the distinct phrases follow the same word.
    letters = np.random.default_rng(0).choice(
        np.frombuffer(b"aeilnou", np.uint8), (20_000, 8)
    )
    texts = EncodedTexts([b" the ".join(map(bytes, letters))], NIBBLE_CODE)
    assert max_shard_fraction([b"the"]) < 0.05 < 0.3 < max_shard_fraction([])


def reference_bit_cost(text, counts):
    """Compute a text's code length bit by bit, starting from an untrained mixer and updating it after each batch."""
    weights = np.full((12, 4), 0.25)
    gains = np.ones(12)
    nibbles = list(reference_contexts(text))
    bits = 0.0
    offset = 0
    while batch := nibbles[offset : offset + min(max(offset // 2, 128), 4_096)]:
        weight_grads = np.zeros((12, 4))
        gain_grads = np.zeros(12)
        gate_counts = np.zeros((12, 1))
        for contexts, value in batch:
            gate_counts[gate := min(len(contexts[2][1]), 11)] += 1
            for width in (8, 4, 2, 1):
                branch_counts = (
                    np.array(
                        [
                            counts[context].reshape(-1, width).sum(axis=1)
                            for context in contexts
                        ]
                    )
                    + 0.2
                )
                inputs = np.round(
                    np.log(
                        branch_counts[:, value // width]
                        / branch_counts[:, (value // width) ^ 1]
                    ),
                    1,
                )
                logit = weights[gate] @ inputs
                gain_bin = min(int(2 * abs(logit)), 11)
                prob = 1 / (1 + math.exp(-gains[gain_bin] * logit))
                bits -= math.log2(prob)
                weight_grads[gate] += (1 - prob) * inputs
                gain_grads[gain_bin] += (1 - prob) * logit
        weights += 0.3 * weight_grads / (gate_counts + 400)
        gains += gain_grads / (len(batch) + 400)
        offset += len(batch)
    return bits


def test_code_lengths_match_bitwise_reference_mixer(code_lengths, plain_counts):
    texts = [
        TextGenerator(2).text(150).encode(),
        TextGenerator(3).text(150).encode(),
        b"",
        "a é 東京 a".encode(),
    ]
    assert code_lengths(*texts) == pytest.approx(
        [reference_bit_cost(text, plain_counts) for text in texts], rel=1e-4
    )


def test_nibble_code_is_prefix_free():
    codewords = [
        bytes(nibble & 15 for nibble in row if nibble != 0xFF)
        for row in NIBBLE_CODE.view(np.uint8).reshape(256, 4)
    ]
    assert not any(a.startswith(b) for a, b in itertools.permutations(codewords, 2))
    assert len(codewords[ord(" ")]) == 1


def test_nibble_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    slots = context_mixing.nibble_log_odds(rng.geometric(0.01, 4 * 16), False).reshape(
        4, 16
    )
    mixer = Mixers.untrained()
    mixer.weights[:], mixer.gains[:] = rng.random(mixer.weights.shape), 2 * rng.random(
        mixer.gains.shape
    )
    bits = mixer.copies(16).read(
        np.arange(16), np.ones(16, int), slots.T.copy().view(np.int8), np.full(16, 3)
    )
    assert (2.0**-bits).sum() == pytest.approx(1, abs=1e-5)


def test_code_length_is_independent_of_other_texts_in_batch(code_lengths):
    texts = [TextGenerator(2).text(size).encode() for size in (3, 2_000, 0, 40, 700)]
    assert code_lengths(*texts) == pytest.approx(
        [code_lengths(text)[0] for text in texts], rel=1e-5
    )


def test_mixer_adapts_online(code_lengths):
    text = TextGenerator(3).text(1_000).encode()
    bits_once, bits_twice = code_lengths(text, text + b" " + text)
    assert bits_twice - bits_once < 0.999 * bits_once


def test_bit_probabilities_are_uniform_without_training_data(spark):
    (row,) = lm_scoring.score_documents(
        make_edge_case_df(spark, [Doc(HELD_OUT_IDS[0], "all alone")])
    ).collect()
    (n_nibbles,) = EncodedTexts(
        [b"all alone"], context_mixing.build_nibble_code(np.zeros(256))
    ).lengths
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 4 * n_nibbles / 10))


def test_empty_input_returns_no_rows(spark):
    assert lm_scoring.score_documents(
        spark.createDataFrame([], "doc_id BIGINT, text STRING")
    ).isEmpty()

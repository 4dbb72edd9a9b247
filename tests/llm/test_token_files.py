"""Round-trip tests for token files and their range coder."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit, overlay
from tokenizers import Tokenizer

from allotment.llm import range_coder, tokenizing
from allotment.llm.queries import BYTE_PAIRS, get_tokenizer_path
from allotment.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Doc,
    TextGenerator,
    make_edge_case_df,
    make_docs,
)

RNG = np.random.default_rng(0)
TOKEN_STREAMS = {
    "one id": np.array([50_256]),
    "constant": np.full(70_001, 50_256),
    "zeros": np.zeros(513, int),
    "uniform": RNG.integers(50_257, size=40_000),
    "skewed": RNG.zipf(1.3, 200_003) % 50_257,
}


@pytest.mark.parametrize("name", TOKEN_STREAMS)
def test_range_coder_round_trips(name):
    ids = TOKEN_STREAMS[name]
    assert np.array_equal(
        range_coder.decode(range_coder.encode(ids, 50_257), len(ids), 50_257), ids
    )


@pytest.mark.parametrize("order", [1, 2])
def test_range_coder_uses_context_to_compress(order):
    """All 64 IDs are equally likely overall, but 90% of tokens are determined by the previous one or two."""
    ids = list(RNG.integers(64, size=300_000))
    for pos in np.flatnonzero(RNG.random(len(ids)) < 0.9)[order:]:
        ids[pos] = (sum(ids[pos - order : pos]) + 1) % 64
    assert 8 * len(range_coder.encode(np.array(ids), 64)) / len(ids) < 2


def test_range_coder_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        range_coder.encode(np.array([1, 64]), 64)


@pytest.fixture(scope="module", params=[BYTE_PAIRS, "word_bpe_49k.json"])
def both_tokenizers(request):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return reference_tokenizer, tokenizing.CachingTokenizer(
        reference_tokenizer.to_str()
    )


TEXT_FRAGMENTS = [
    *" \n\t.,'<a1é\x85\xa0 　\x1cяA🍇",
    "  ",
    "\n\n",
    "the",
    "'s",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_tokenizer_matches_reference_tokenizer(both_tokenizers, texts):
    reference_tokenizer, caching_tokenizer = both_tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_CACHE_BYTES", 5_000)
        ids, lengths = caching_tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert (list(ids), list(lengths)) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )


def test_token_files_round_trip_in_order_and_detect_corruption(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    generator = TextGenerator(8)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIRS))
    docs = make_docs(
        [generator.text(size) for size in (5, 50, 500, 20_000) * 4] + EDGE_CASE_TEXTS
    )
    docs = [Doc(None, "no id"), *sorted(docs + docs[:3], key=lambda doc: doc.doc_id)]
    path = str(tmp_path / "tokens")
    corrupt_path = str(tmp_path / "damaged")
    write_token_files(
        make_edge_case_df(spark, docs, repeats=False),
        path,
        get_tokenizer_path(BYTE_PAIRS),
        2,
        block_bytes=4_000,
    )

    start = 0
    for doc, row in zip(
        docs,
        sorted(read_token_files(spark, path).collect(), key=lambda row: row.start),
        strict=True,
    ):
        ids = [
            *reference_tokenizer.encode(doc.text or "", add_special_tokens=False).ids,
            2,
        ]
        assert (*row[:3], list(np.frombuffer(row.ids, "<u4"))) == (
            doc.doc_id,
            start,
            len(ids),
            ids,
        )
        start += len(ids)

    # Simulate corruption by overwriting four bytes in the middle of each block.
    corrupt_code = overlay(
        "code", lit(b"\x01\x02\x03\x04"), (length("code") / 2).cast("int")
    )
    spark.read.parquet(path).filter(length("code") > 1_000).withColumn(
        "code", corrupt_code
    ).write.parquet(corrupt_path)
    with pytest.raises(Exception, match="wrong checksum"):
        read_token_files(spark, corrupt_path).collect()

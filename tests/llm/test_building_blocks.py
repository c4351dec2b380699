import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hotfire.llm.arrays import hash_bucket
from hotfire.llm.blocks import BLOCK_SCHEMA, Buckets, joined, pack, unpack_blocks
from hotfire.llm.components import connected_components
from hotfire.llm.spans import merge_ranges
from hotfire.llm.text import Texts, sequence_hashes
from hotfire.llm.word_cache import WordCache
from hotfire.operators.frames import create_local_df
from tests.llm.samples import find_connected_components

examples = settings(deadline=None, database=None)


@examples
@given(st.lists(st.none() | st.text("ab \n\t\x00é 😀", max_size=90), min_size=1))
def test_words_match_regex_and_map_one_to_one_to_hashes(texts):
    words = Texts.of(pa.array(texts, pa.string())).words()
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    actual = [word.decode() for word in words.strings().to_pylist()]
    assert actual == [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (79 - i) for i in range(80)]
    variants += ["a" * length for length in range(1, 80)] + [
        "a" * length + "\x00" for length in range(1, 80)
    ]
    assert len(set(Texts.of(pa.array(variants)).words().hashes())) == len(variants)


def test_sequence_hash_depends_on_word_order_but_not_offset():
    hashes = Texts.of(pa.array(["a b c x a b c b a c"])).words().hashes()
    starts = np.array([0, 4, 7])
    first, repeated, reordered = sequence_hashes(hashes, starts, starts + 3)
    assert first == repeated != reordered


@examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(-(2**63), 2**63 - 1), st.integers(250, 260)
        )
    )
)
def test_pack_round_trip_preserves_records_and_buckets(records):
    buckets, wide, narrow = np.array(records, np.int64).reshape(-1, 3).T
    fields = ("wide", "absent", "narrow")
    blocks = pa.Table.from_batches(
        [pack(buckets, {"wide": wide, "narrow": narrow}, fields)]
    )
    unpacked = [
        (bucket, *values)
        for i, bucket in enumerate(blocks["bucket"].to_pylist())
        for values in zip(*unpack_blocks(blocks.slice(i, 1), fields).values())
    ]
    assert sorted(unpacked) == sorted(
        (bucket, wide, 0, narrow) for bucket, wide, narrow in records
    )


@pytest.mark.parametrize("relays", [0, 5])
def test_shuffles_each_record_to_its_bucket_once_despite_hot_key(spark, relays):
    buckets = Buckets(("key", "number", "optional"), 37, relays)
    record_ids = np.arange(3000)
    keys = np.where(record_ids % 3 == 0, -1, record_ids // 4)

    def pack_batches(batches):
        for batch in batches:
            for chunk_ids in np.array_split(batch["id"].to_numpy(), 10):
                odd_ids = chunk_ids[chunk_ids % 2 == 1]
                even_ids = chunk_ids[chunk_ids % 2 == 0]
                yield buckets.pack(
                    keys[odd_ids],
                    {
                        "key": keys[odd_ids],
                        "number": odd_ids,
                        "optional": odd_ids << 40,
                    },
                )
                yield buckets.pack(
                    keys[even_ids], {"key": keys[even_ids], "number": even_ids}
                )

    def collect_bucket(chunks):
        yield pa.record_batch(
            {
                "records": [
                    sorted(np.column_stack(list(joined(chunks).values())).tolist())
                ]
            }
        )

    blocks_df = spark.range(0, len(record_ids), 1, 4).mapInArrow(
        pack_batches, BLOCK_SCHEMA
    )
    actual = buckets.each(
        blocks_df, collect_bucket, "records array<array<long>>"
    ).collect()
    records = np.column_stack([keys, record_ids, (record_ids << 40) * (record_ids % 2)])
    expected = [
        records[hash_bucket(keys, buckets.count) == bucket].tolist()
        for bucket in range(buckets.count)
    ]
    assert sorted(row.records for row in actual) == sorted(map(sorted, expected))


def test_packs_many_records_per_block_when_buckets_outnumber_records():
    buckets = Buckets.holding(16 * 10**12, ("key",))
    keys = np.arange(330_000)
    assert buckets.count > 100 * len(keys)
    assert len(buckets.pack(keys, {"key": keys})) < len(keys) / 50


def test_merges_adjacent_and_nested_ranges():
    starts, ends = merge_ranges(
        np.array([20, 0, 2, 10, 13]), np.array([21, 10, 4, 12, 15])
    )
    assert list(zip(starts, ends)) == [(0, 12), (13, 15), (20, 21)]


@pytest.mark.parametrize("capacity", [8, 1000])
def test_word_cache_encodes_all_words_even_when_full(capacity):
    cache = WordCache(
        lambda words: [np.array(list(word), np.int32).tobytes() for word in words],
        capacity,
    )
    similar_words = [
        b"a" * length + suffix
        for length in range(1, 30)
        for suffix in (b"", b"b", b"\0")
    ]
    for seed in range(30):
        words = random.Random(seed).choices(similar_words[: 9 * (1 + seed % 10)], k=40)
        ids = cache.encode(
            Texts.of(
                pa.array([b"", b" ".join(words[:15]), b" ".join(words[15:])])
            ).words()
        ).to_pylist()
        assert ids == [[], list(b"".join(words[:15])), list(b"".join(words[15:]))]


@pytest.mark.usefixtures("small_tasks")
def test_connected_components_when_edges_exceed_task_row_limit(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 2000), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(4900, 5000)),
        (7, 7),
        (-4, 3),
        (3, -4),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    rng.shuffle(edges)
    actual_df = connected_components(
        create_local_df(spark, edges, "a long, b long").repartition(4)
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )

"""Round-trip tests for ORC token files and hash-partitioned shards."""

import random
from collections import Counter
from itertools import accumulate
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.llm.corpus import sort_rows, frame, odd_rows, prose
from tests.support import get_physical_plan
from viewtally import storage
from viewtally.llm import shards, token_files
from viewtally.llm.documents import read_tokenizer_file
from viewtally.llm.queries import BYTE_TOKENIZER_FILE
from viewtally.llm.text_encoder import TextEncoder
from viewtally.workspace import session_settings


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_store_tokenizer_ids_in_order(spark, tmp_path, name):
    whitespace_texts = [
        "a  b   c \n d  e   f ",
        "x  <|endoftext|> y<|endoftext|>",
        "it 's I'll  'd é é ",
        "\n\n ",
        "z",
    ]
    rows = [
        *odd_rows(),
        *enumerate(whitespace_texts),
        *((n, prose(n, 20)) for n in range(10, 60)),
    ]
    tokenizer_json = read_tokenizer_file(spark, name)
    path = str(tmp_path / "ids")
    token_files.write_token_files(frame(spark, rows), path, tokenizer_json)
    stored_rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])
        for row in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows),
    ][:-1]


def test_word_splitting_preserves_token_ids(spark):
    rng = random.Random(8)
    tokenizer_json = read_tokenizer_file(spark, BYTE_TOKENIZER_FILE)
    fragments = [
        *" \n\t\r\x1c\x00.,'!-<|1aZsé×я日😀\xa0\u2003\x85",
        "  ",
        "\n\n",
        "'ll",
        "the",
        " of",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoder._cache._capacity = 5000
    batches = [
        encoder.encode(pa.array(texts[offset : offset + 500]))
        for offset in range(0, len(texts), 500)
    ]
    encoded = pa.concat_arrays(batches).to_pylist()
    assert encoded == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_token_files_have_stripes_indexes_and_bloom_filters(spark, tmp_path):
    path = str(tmp_path / "ids")
    docs_df = frame(spark, [(2 * n, prose(n, 60)) for n in range(6000)])
    token_files.write_token_files(
        docs_df,
        path,
        read_tokenizer_file(spark, BYTE_TOKENIZER_FILE),
        stripe_bytes=1 << 16,
    )
    largest_file = max(
        Path(path).glob("tokens/*.orc"), key=lambda file: file.stat().st_size
    )
    assert (
        orc.ORCFile(largest_file).nstripes > 1
        and orc.ORCFile(largest_file).row_index_stride == 1000
    )

    java_class = lambda name: storage.get_java_class(spark, name)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    orc_file_class = java_class("org.apache.orc.OrcFile")
    reader = orc_file_class.createReader(
        java_class("org.apache.hadoop.fs.Path")(str(largest_file)),
        orc_file_class.readerOptions(hadoop_conf),
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert (
        "BLOOM_FILTER_UTF8" in footer
        and "ROW_INDEX" in footer
        and "DIRECT_V2" in footer
    )

    lookup_df = token_files.read_token_files(spark, path, [7, 8000])
    assert "In(doc_id, [7,8000])" in get_physical_plan(lookup_df)
    assert sort_rows(lookup_df) == sort_rows(
        token_files.read_token_files(spark, path).filter("doc_id + 0 = 8000")
    )


def test_lookup_prunes_to_one_file_and_one_row_group(spark, tmp_path):
    path = str(tmp_path / "ids")
    docs_df = frame(spark, [(2 * n, f"text {n}") for n in range(20_000)])

    def count_scanned_rows(df):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        token_files.write_token_files(
            docs_df,
            path,
            read_tokenizer_file(spark, BYTE_TOKENIZER_FILE),
            group_rows=1000,
        )
        expected = sort_rows(
            token_files.read_token_files(spark, path).filter("doc_id + 0 = 22222")
        )
        files = Path(path).glob("tokens/*.orc")
        other_files = [
            file
            for file in files
            if 22222 not in orc.read_table(file, ["doc_id"])[0].to_pylist()
        ]
        assert len(other_files) == 7
        # Deliberately corrupt the other files so that the lookup fails if it opens any of them.
        for file in other_files:
            file.write_bytes(b"unreadable" * 100)
        present_df, absent_df, out_of_range_df = (
            token_files.read_token_files(spark, path, [i])
            for i in (22222, 22223, 10**9)
        )
        assert (
            sort_rows(present_df) == expected
            and 0 < count_scanned_rows(present_df) <= 1000
        )
        assert (
            sort_rows(absent_df) == sort_rows(out_of_range_df) == []
            and count_scanned_rows(absent_df) == 0
        )


def test_shards_match_recursive_bucket_splitting(spark, tmp_path):
    rows = [
        *((n, prose(n, n % 50)) for n in range(-5, 400)),
        *[(77, "copy" * 50)] * 30,
        (500, None),
    ]

    def hash_bits(doc_id):
        return f"{xxh64_intdigest(doc_id.to_bytes(8, 'little', signed=True), 42):064b}"

    def split_buckets(prefix, bucket_rows):
        if (
            sum(len((text or "").encode()) for _, text in bucket_rows) > 2500
            and len({doc_id for doc_id, _ in bucket_rows}) > 1
        ):
            for child_prefix in (prefix + "0", prefix + "1"):
                yield from split_buckets(
                    child_prefix,
                    [
                        row
                        for row in bucket_rows
                        if hash_bits(row[0]).startswith(child_prefix)
                    ],
                )
        elif bucket_rows:
            yield prefix, bucket_rows

    directory_df = shards.write_shards(
        frame(spark, rows), str(tmp_path / "shards"), max_bytes=2500
    )
    assert sort_rows(directory_df.select("prefix", "n_rows")) == sort_rows(
        (prefix, len(bucket_rows)) for prefix, bucket_rows in split_buckets("", rows)
    )
    expected_assignments = [
        (doc_id, int(f"1{prefix}", 2))
        for prefix, bucket_rows in split_buckets("", rows)
        for doc_id, _ in bucket_rows
    ]
    assert sort_rows(
        shards.read_shards(spark, str(tmp_path / "shards")).select(
            "row.doc_id", "shard"
        )
    ) == sort_rows(expected_assignments)


def test_empty_table_round_trip_preserves_schema(spark, tmp_path):
    shards.write_shards(frame(spark, []), str(tmp_path / "shards"))
    assert (
        shards.find_document(spark, str(tmp_path / "shards"), 1).dtypes
        == frame(spark, []).dtypes
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_only_oversized_buckets_split_and_every_row_is_stored(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(shards, "_PASS_BITS", 4)
    max_bytes, path = 3000, str(tmp_path / "shards")
    docs_df = frame(
        spark,
        [
            *odd_rows(),
            *((n, prose(n, n % 50)) for n in range(300)),
            *[(77, "copy" * 50)] * 30,
        ],
    )
    directory = {
        row.shard: row
        for row in shards.write_shards(
            docs_df, path, max_bytes, broadcast_bytes
        ).collect()
    }
    stored_df = shards.read_shards(spark, path)
    assert sort_rows(stored_df.select("row.*")) == sort_rows(docs_df)

    bucket_bytes = Counter()
    rows = stored_df.collect()
    for row, shard in rows:
        bucket_bytes.update(
            {
                shard >> shift: len((row.text or "").encode())
                for shift in range(shard.bit_length())
            }
        )
    for shard, entry in directory.items():
        assert (
            entry.n_bytes == bucket_bytes[shard]
            and bucket_bytes[shard // 2] > max_bytes
            and f"{shard:b}" == "1" + entry.prefix
        )
        n_files = len(list(Path(path).glob(f"*/shard={shard}/part*")))
        assert entry.oversized == (entry.n_bytes > max_bytes) and 1 <= n_files <= max(
            ceil(entry.n_bytes / max_bytes), 1
        )
    assert {row.doc_id for row, shard in rows if directory[shard].oversized} == {
        77,
        906,
    }
    assert (
        shards.find_document(spark, path, 905).count() == 3
        and shards.find_document(spark, path, 555).isEmpty()
    )

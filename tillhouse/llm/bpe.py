"""BPE encoding and decoding, with deduplication of text shared between documents.

Texts are split by content-defined chunking with a rolling hash, so copies and quoted passages get
the same boundaries regardless of position. Duplicate chunks are encoded once and joined back to the
documents that contain them; the rest are encoded in place. Because boundaries can fall inside
words, an expanding window around each one is re-encoded until the result exactly matches the chunks
on both sides.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, chain, compress, count, filterfalse, pairwise
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_list_array, lengths_to_offsets
from tillhouse.llm.corpus import (
    Batches,
    broadcast,
    join_to_aggregate,
    map_batches,
    map_texts,
    read_vocabulary,
    iter_text_slices,
    repartition_small_input,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sieve import BloomFilter
from tillhouse.sources.scratch import materialise

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Rolling hash window size. Also the minimum length of every chunk except a text's last.
HASH_WINDOW_CHARS = 32

# A word with its leading Unicode whitespace. Tokens must not span two such words.
WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(
    f"[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++|[{WHITESPACE_CHARS}]++"
)
WORD_END = re.compile(f"[^{WHITESPACE_CHARS}](?=[{WHITESPACE_CHARS}])")
LAST_WORD_END = re.compile(f".*{WORD_END.pattern}", re.DOTALL)

# Tokens must not merge a letter with trailing punctuation either. Letters range from Latin to
# Cyrillic, except the dotted capital I, whose lowercase form ends in a mark treated as punctuation.
PUNCTUATION = ".,;:!?#$%&*)"
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f\u03b1-\u03c9\u0400-\u0481"
PLAIN_WORD = re.compile(f" [{LETTERS}]{{1,31}}")

# Delimiter placed between plain words when they are encoded in one batch.
SEPARATOR = " 0"

# Limits for each worker's cache of token IDs by word, which takes about 100 MB when full.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_CHARS = 32

ID_BYTES = 4


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    packed: bool = False,
    decoded: bool = False,
    chunk_chars: int = 512,
) -> DataFrame:
    """Encode each row into `doc_id`, `n_tokens`, `token_ids`, `n_chunks` and `n_shared_chunks`.

    Token IDs match the `tokenizers` library's output for the whole text, without added special
    tokens, truncation or padding. They are returned as an array or, if `packed`, as the bytes of
    little-endian 32-bit integers. If `decoded`, an extra `decoded` column holds the decoded text.

    Null or empty text produces no tokens. Null or duplicate document IDs are safe because chunks
    are identified by content. Other columns are ignored, and empty input produces empty output.
    `chunk_chars` is the target chunk length and does not affect the token IDs.
    """
    # Key on both ID and text, or a duplicated ID would collect the chunks of all its texts.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("holder"))
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    chunk_refs = _find_shared_chunks(docs, chunk_chars)
    encodings = lookup_join(
        chunk_refs,
        _encode_shared_chunks(docs, chunk_refs, tokenizer_bc, chunk_chars),
        "digest",
        "inner",
    )
    encodings_by_doc = encodings.groupBy("holder").agg(
        F.collect_list(F.struct("digest", "ids")).alias("ready")
    )

    bloom_filter = BloomFilter(chunk_refs.select("holder").distinct())
    candidate_docs = bloom_filter.passed(docs).join(
        encodings_by_doc.hint("merge"), "holder", "left"
    )
    all_docs = candidate_docs.unionByName(
        bloom_filter.stopped(repartition_small_input(docs)), allowMissingColumns=True
    )

    columns_ddl = f"""
        n_tokens bigint, token_ids {"binary" if packed else "array<int>"},
        n_chunks bigint, n_shared_chunks bigint {", decoded string" if decoded else ""}
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def encode_text(
        text: str, shared_chunks: list[dict] | None
    ) -> tuple[bytes, int, int]:
        ids_by_digest = {chunk["digest"]: chunk["ids"] for chunk in shared_chunks or ()}
        chunks = split_into_chunks(text, chunk_chars)
        shared_ids = [ids_by_digest.get(_hash_chunk(chunk)) for chunk in chunks]
        unshared_ids = iter(
            tokenizer_bc.value.encode_all(
                c for c, ids in zip(chunks, shared_ids) if ids is None
            )
        )
        encoded_chunks = [
            next(unshared_ids) if ids is None else ids for ids in shared_ids
        ]
        merged_ids = merge_encoded_chunks(
            chunks, encoded_chunks, tokenizer_bc.value.encode
        )
        return merged_ids, len(chunks), len(chunks) - shared_ids.count(None)

    def encode_batches(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            encoded = map(encode_text, texts.to_pylist(), batch["ready"].to_pylist())
            packed_ids, *chunk_counts = zip(*encoded)
            token_counts = [len(ids) // ID_BYTES for ids in packed_ids]
            id_lists = to_list_array(
                np.frombuffer(b"".join(packed_ids), "<i4"),
                lengths_to_offsets(token_counts),
            )
            columns = [
                batch["doc_id"],
                token_counts,
                packed_ids if packed else id_lists,
                *chunk_counts,
            ]
            if decoded:
                columns.append(tokenizer_bc.value.decode(id_lists))
            yield pa.record_batch(columns, schema=arrow_schema)

    return map_batches(all_docs, encode_batches, schema)


def decode_documents(
    encoded_docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's `token_ids` array, special tokens included, returning `doc_id` and `text`.

    A null array decodes to null. Null and out-of-vocabulary token IDs are skipped.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_docs.sparkSession, tokenizer_path)
    max_token_id = len(tokenizer_bc.value.spellings) - 1

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(ids)

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, max_token_id)
    )
    return encoded_docs.select("doc_id", decode(valid_ids).alias("text"))


def split_into_chunks(text: str, chunk_chars: int) -> list[str]:
    """Split where the gear hash of the last `HASH_WINDOW_CHARS` characters is below a threshold."""
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    boundaries = [0]
    for boundary in (hashes < 2**32 // chunk_chars).nonzero()[0].tolist():
        if boundary - boundaries[-1] >= HASH_WINDOW_CHARS:
            boundaries.append(boundary)
    return [
        text[start:stop] for start, stop in pairwise([*boundaries, len(text)]) if stop
    ]


def merge_encoded_chunks(
    chunks: Sequence[str],
    encoded_chunks: Sequence[bytes],
    encode: Callable[[str], bytes],
) -> bytes:
    """Merge per-chunk encodings into the packed token IDs of the whole text.

    A window of whole words around each chunk boundary is re-encoded. It is accepted once its two
    halves reproduce the adjacent chunks' tokens, and encoding across the boundary leaves its
    outermost tokens unchanged. Until then it is doubled, spanning further chunks if necessary.
    """
    text = "".join(chunks)
    offsets = lengths_to_offsets(list(map(len, chunks))).tolist()
    ids = bytearray(b"".join(encoded_chunks[:1]))
    n_merged = 1
    while n_merged < len(chunks):
        boundary, radius = offsets[n_merged], 8
        while True:
            prev_word = LAST_WORD_END.match(text, 0, max(boundary - radius, 0))
            next_word = WORD_END.search(text, boundary + radius)
            start = prev_word.end() if prev_word else 0
            stop = next_word.end() if next_word else len(text)
            last_idx = bisect_left(offsets, stop) - 1
            tail_ids = encode(text[start:boundary])
            head_ids = encode(text[offsets[last_idx] : stop])
            window_ids = encode(text[start:stop])
            left_matches = ids.endswith(tail_ids) and window_ids.startswith(
                tail_ids[:ID_BYTES]
            )
            right_matches = encoded_chunks[last_idx].startswith(
                head_ids
            ) and window_ids.endswith(head_ids[-ID_BYTES:])
            if (left_matches or not prev_word) and (right_matches or not next_word):
                break
            radius *= 2
        ids[len(ids) - len(tail_ids) :] = (
            window_ids + encoded_chunks[last_idx][len(head_ids) :]
        )
        n_merged = last_idx + 1
    return bytes(ids)


class CachedTokenizer(dict):
    """A tokenizer wrapper that also acts as a dict caching packed token IDs by word."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = map(
            self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(vocabulary, pa.string())
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        sample_text = " ".join(
            [
                "It's one of the  tests.\n\n 12 (and more)\tlines,",
                *added_tokens,
                "too!! ",
            ]
        )
        if self.encode_all([sample_text]) != [self._encode_whole(sample_text)]:
            raise ValueError(
                "the tokenizer must end its tokens at white space and punctuation"
            )

    def __missing__(self, word: str) -> bytes:
        stripped = word.rstrip(PUNCTUATION)
        if stripped != word and PLAIN_WORD.fullmatch(stripped):
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = self._encode_whole(word)
        if len(word) <= MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORD.findall(text)))

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Encode each text, batching all uncached plain words into a single tokenizer call."""
        words_by_text = list(map(WORD.findall, texts))
        words = list(chain.from_iterable(words_by_text))
        encoded_words = list(map(self.get, words))
        cache_misses = list(compress(count(), map(not_, encoded_words)))
        self._learn({words[idx].rstrip(PUNCTUATION) for idx in cache_misses})
        for idx in cache_misses:
            encoded_words[idx] = self[words[idx]]
        offsets = accumulate(map(len, words_by_text), initial=0)
        return [
            b"".join(encoded_words[start:stop]) for start, stop in pairwise(offsets)
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if self.tokenizer.decoder is None:
            # Without a decoder the library just joins tokens with spaces; Arrow is much faster.
            offsets = ids.offsets.to_numpy()
            tokens = self.spellings.take(ids.values[offsets[0] : offsets[-1]])
            texts = pc.binary_join(to_list_array(tokens, offsets - offsets[0]), " ")
        else:
            decoded = (
                self.tokenizer.decode(token_ids.as_py() or [], False)
                for token_ids in ids
            )
            texts = pa.array(decoded, pa.string())
        return pc.if_else(ids.is_valid(), texts, None) if ids.null_count else texts

    def _learn(self, words: set[str]) -> None:
        # Evict the newest entries, since the most frequent words were cached first.
        if len(self) > MAX_CACHED_WORDS:
            for _ in range(len(self) - MAX_CACHED_WORDS * 3 // 4):
                self.popitem()
        new_words = list(
            filter(PLAIN_WORD.fullmatch, filterfalse(self.__contains__, words))
        )
        encoded_words = self._encode_whole(SEPARATOR.join(new_words)).split(
            self[SEPARATOR]
        )
        if len(encoded_words) == len(new_words) and not any(
            len(ids) % ID_BYTES for ids in encoded_words
        ):
            self.update(zip(new_words, encoded_words))

    def _encode_whole(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()


def _broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    return broadcast(
        spark, CachedTokenizer(read_vocabulary(spark, path, DEFAULT_TOKENIZER))
    )


def _hash_chunk(chunk: str) -> bytes:
    return xxhash.xxh3_128_digest(chunk.encode())


def _find_shared_chunks(docs: DataFrame, chunk_chars: int) -> DataFrame:
    """Return the `digest` and document key (`holder`) of chunks that occur in multiple rows.

    `first` flags the lowest document key for each digest.
    """

    def compute_digests(texts: pa.Array) -> list:
        chunks_by_text = (
            split_into_chunks(text, chunk_chars) for text in texts.to_pylist()
        )
        return [[sorted(set(map(_hash_chunk, chunks))) for chunks in chunks_by_text]]

    digests_by_doc = map_texts(
        docs, compute_digests, "digests array<binary>", ["holder"]
    )
    chunk_refs = materialise(
        digests_by_doc.select(F.explode("digests").alias("digest"), "holder")
    )
    chunk_stats = chunk_refs.groupBy("digest").agg(
        F.min("holder").alias("lowest"), F.count("*").alias("uses")
    )
    shared_refs = join_to_aggregate(
        chunk_refs, chunk_stats.where("uses > 1")
    ).repartition("holder")
    return materialise(
        shared_refs.selectExpr(
            "digest", "holder", "holder = lowest AS first"
        ).distinct()
    )


def _encode_shared_chunks(
    docs: DataFrame, chunk_refs: DataFrame, tokenizer_bc: Broadcast, chunk_chars: int
) -> DataFrame:
    """Return each shared chunk's `digest` and `ids`, encoded from the first document with it."""
    digests_by_doc = (
        chunk_refs.where("first")
        .groupBy("holder")
        .agg(F.collect_list("digest").alias("digests"))
    )
    source_docs = (
        BloomFilter(digests_by_doc.select("holder"))
        .passed(docs)
        .join(digests_by_doc.hint("merge"), "holder")
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            digests = set(batch["digests"].flatten().to_pylist())
            chunks = (
                c
                for text in texts.to_pylist()
                for c in split_into_chunks(text, chunk_chars)
            )
            shared_chunks = {
                digest: chunk
                for chunk in chunks
                if (digest := _hash_chunk(chunk)) in digests
            }
            columns = shared_chunks, tokenizer_bc.value.encode_all(
                shared_chunks.values()
            )
            yield pa.record_batch(
                [pa.array(col, pa.binary()) for col in columns], ["digest", "ids"]
            )

    deduplicated_docs = source_docs.dropDuplicates(["holder", "text"])
    return materialise(
        map_batches(deduplicated_docs, encode_batches, "digest binary, ids binary")
    )

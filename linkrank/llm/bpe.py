"""BPE encoding with a lookup table of distinct words, and decoding with a table of token pieces.

A corpus has far fewer distinct words than word occurrences, so each word is encoded once and its
token ids are joined back by position. A bounded number of the most frequent words are broadcast,
which covers all hot keys and nearly all occurrences. The remaining words use a shuffle join.

``token_ids`` is a binary column of packed little-endian unsigned 32-bit integers, the format that
training data loaders read: ``numpy.frombuffer(token_ids, "<u4")``.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from linkrank.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    materialize,
    sanitized_text,
)
from linkrank.llm.words import (
    lengths_to_offsets,
    pack_uint32_lists,
    slice_batches,
    unpack_uint32_lists,
)

ID_BYTES = 4
_COMMON_WORD_BYTES = 32
# Each lookup rebuilds the hash table of common words, so use large batches to amortize the cost.
_LOOKUP_BYTES = 8 << 20


def load_tokenizer(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> Tokenizer:
    """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is only needed on the driver.
    """
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


def encode_texts(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_common_words: int = 1_000_000,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    The tokenizer must discard whitespace so that words can be encoded independently. At most
    ``max_common_words`` words of up to 32 bytes are broadcast; this limit does not affect the
    result. ``decode`` adds the same column as :func:`decode_tokens` without needing a second
    Python worker per task.

    No special tokens are added, and texts and words are never truncated. Null or blank texts
    produce no tokens. All rows are preserved, including duplicates and rows with a null id. An
    empty input produces an empty output.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    texts = documents.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    word_table = materialize(
        _build_word_table(texts, broadcast(_serialize_word_tokenizer(tokenizer)))
    )
    is_common = col("level") >= _min_common_frequency_level(
        word_table, max_common_words
    )
    common_table = (
        word_table.filter(is_common).toArrow().sort_by([("level", "descending")])
    )
    words_bc, ids_bc = (
        broadcast(_serialize_array(common_table.select([name])))
        for name in ("word", "ids")
    )
    rare_ids = materialize(
        _extract_rare_words(texts, words_bc)
        .join(word_table.filter(~is_common), "word")
        .groupBy("document")
        .agg(
            sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare_ids")
        )
    )
    indexed = _encode_word_indices(texts, words_bc).join(rare_ids, "document", "left")
    encoded = _assemble_token_ids(
        indexed, ids_bc, broadcast(_build_piece_table(tokenizer)) if decode else None
    )
    n_tokens = (octet_length("token_ids") / ID_BYTES).cast("long").alias("n_tokens")
    return encoded.select("document.doc_id", n_tokens, *encoded.columns[1:])


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids``, including special tokens.

    Ids are looked up in a broadcast table of token pieces, which is only the size of the
    vocabulary. Null or empty ``token_ids`` decode to an empty string, and unknown ids are skipped.
    """
    pieces_bc = encoded.sparkSession.sparkContext.broadcast(
        _build_piece_table(tokenizer)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(batches, pieces_bc.value)

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, encoded.withColumn("decoded", lit("")).schema)


def _build_piece_table(tokenizer: Tokenizer) -> pa.Array:
    """Return token pieces indexed by id, with a trailing null for out-of-vocabulary ids."""
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer must decode by joining its pieces with spaces")
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    return pa.array([*map(tokenizer.id_to_token, range(vocab_size)), None], pa.string())


def _decode_batches(
    batches: Iterator[pa.RecordBatch], piece_table: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "token_ids"):
        ids, offsets = unpack_uint32_lists(batch["token_ids"])
        pieces = piece_table.take(np.minimum(ids, len(piece_table) - 1))
        valid_pieces = _filter_list_elements(pieces, offsets, pieces.is_valid())
        yield batch.append_column("decoded", pc.binary_join(valid_pieces, " "))


def _serialize_word_tokenizer(tokenizer: Tokenizer) -> str:
    clone = Tokenizer.from_str(tokenizer.to_str())
    clone.no_truncation()
    clone.no_padding()
    single_ids, repeated_ids = (
        clone.encode(text, add_special_tokens=False).ids for text in ("a", " a \n a")
    )
    if repeated_ids != single_ids + single_ids:
        raise ValueError(
            "the tokenizer must drop white space and encode each word by itself"
        )
    return clone.to_str()


def _serialize_array(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_array(array_bc: Broadcast) -> pa.Array:
    return pa.ipc.open_stream(array_bc.value).read_all()[0].combine_chunks()


def _filter_list_elements(
    values: pa.Array, offsets: np.ndarray, mask: pa.Array
) -> pa.ListArray:
    prefix_sums = lengths_to_offsets(mask.to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(prefix_sums[offsets], values.filter(mask))


def _split_texts(texts: pa.Array) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    return _filter_list_elements(
        words, word_lists.offsets.to_numpy(), pc.not_equal(words, "")
    )


def _build_word_table(texts: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return each distinct ``word`` with its token ``ids`` and log-scale frequency ``level``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_LOOKUP_BYTES):
            counts = pc.value_counts(_split_texts(batch["text"]).values)
            yield pa.record_batch(counts.flatten(), ["word", "occurrences"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_bc.value)
        # Disable the tokenizer cache: words are already distinct, and it would outlive the task.
        tokenizer.model._resize_cache(0)
        for batch in slice_batches(batches, "word"):
            words = batch["word"].to_pylist()
            encodings = (
                tokenizer.encode(word, add_special_tokens=False) for word in words
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            yield batch.append_column(
                "ids", pack_uint32_lists(ids.values.to_numpy(), ids.offsets.to_numpy())
            )

    is_short = octet_length("word") <= _COMMON_WORD_BYTES
    level = when(is_short, floor(4 * log2(F.sum("occurrences")))).otherwise(0)
    return (
        texts.select("text")
        .mapInArrow(count_words, "word string, occurrences bigint")
        .groupBy("word")
        .agg(level.alias("level"))
        .mapInArrow(encode_words, "word string, level bigint, ids binary")
    )


def _min_common_frequency_level(word_table: DataFrame, max_words: int) -> int:
    """Return the lowest level with at most ``max_words`` words at or above it.

    Words at level 0 are always treated as rare.
    """
    for level, num_words in sorted(
        word_table.groupBy("level").count().collect(), reverse=True
    ):
        max_words -= num_words
        if max_words < 0:
            return level + 1
    return 1


def _extract_rare_words(texts: DataFrame, common_words_bc: Broadcast) -> DataFrame:
    """Return one row per rare word occurrence, with its ``position`` among the document's rare words."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words = _deserialize_array(common_words_bc)
        for batch in slice_batches(batches, size=_LOOKUP_BYTES):
            words = _split_texts(batch["text"])
            is_rare = pc.invert(pc.is_in(words.values, common_words))
            rare_words = _filter_list_elements(
                words.values, words.offsets.to_numpy(), is_rare
            )
            yield pa.record_batch({"document": batch["document"], "words": rare_words})

    word_lists = texts.mapInArrow(
        find_rare_words, f"document {DOCUMENT_KEY_TYPE}, words array<string>"
    )
    return word_lists.select("document", posexplode("words").alias("position", "word"))


def _encode_word_indices(texts: DataFrame, common_words_bc: Broadcast) -> DataFrame:
    """Dictionary-encode each text as 1-based indices into the common words, with 0 for rare words.

    The indices are split into byte planes and compressed, which halves the shuffle size compared
    with the raw text.
    """

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words = _deserialize_array(common_words_bc)
        compress = zstandard.ZstdCompressor(1).compress
        for batch in slice_batches(batches, size=_LOOKUP_BYTES):
            words = _split_texts(batch["text"])
            indices = (
                pc.index_in(words.values, common_words).fill_null(-1).to_numpy() + 1
            )
            index_bytes = indices.astype("<u4").view(np.uint8).reshape(-1, 4)
            bytes_by_doc = np.split(index_bytes, words.offsets.to_numpy()[1:-1])
            compressed = [compress(doc_bytes.T.tobytes()) for doc_bytes in bytes_by_doc]
            yield pa.record_batch(
                {"document": batch["document"], "numbers": compressed}
            )

    return texts.mapInArrow(
        index_words, f"document {DOCUMENT_KEY_TYPE}, numbers binary"
    )


def _assemble_token_ids(
    indexed: DataFrame, common_ids_bc: Broadcast, pieces_bc: Broadcast | None
) -> DataFrame:
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_index = pa.concat_arrays(
            [pa.array([b""]), _deserialize_array(common_ids_bc).cast(pa.binary())]
        )
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in slice_batches(batches, "numbers"):
            byte_planes = map(decompress, batch["numbers"].to_pylist())
            bytes_by_doc = [
                np.frombuffer(buf, np.uint8).reshape(4, -1).T for buf in byte_planes
            ]
            indices = np.concatenate(bytes_by_doc).ravel().view("<u4")
            offsets = lengths_to_offsets([len(doc_bytes) for doc_bytes in bytes_by_doc])
            rare_ids = batch["rare_ids"].flatten().cast(pa.binary())
            ids = pc.replace_with_mask(
                ids_by_index.take(indices), pa.array(indices == 0), rare_ids
            )
            token_ids = pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")
            yield pa.record_batch(
                {"document": batch["document"], "token_ids": token_ids}
            )

    def assemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_batches(assemble(batches), pieces_bc.value)

    schema = f"document {DOCUMENT_KEY_TYPE}, token_ids binary"
    if pieces_bc is None:
        return indexed.mapInArrow(assemble, schema)
    return indexed.mapInArrow(assemble_and_decode, f"{schema}, decoded string")

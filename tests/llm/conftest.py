import os

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

TINY_LIMITS = {
    "llm.embedding_duplicates.BLOCK_VECTORS": 40,
    "llm.near_duplicates.BLOCK_SKETCHES": 16,
    "llm.near_duplicates.BLOCK_SHINGLES": 4000,
    "llm.packing.REMEMBERED_PRE_TOKENS": 50,
    "llm.segmentation.CHUNK_BYTES": 300,
    "llm.substrings.PASSAGE_WINDOWS": 7,
    "llm.substrings.SHARD_TEXT_BYTES": 10_000,
    "llm.substrings.WORDS_PER_COPY": 200,
    "llm.tasks.LARGE_CHUNK_BYTES": 2000,
    "llm.tasks.SMALL_CHUNK_BYTES": 2000,
    "llm.tasks.MAX_FAN_OUT": 3,
    "llm.token_counts.SHARD_TEXT_BYTES": 10_000,
    "llm.token_counts.SHARDS_PER_SET": 3,
    "operators.joins.BROADCAST_BYTES": 0,
    "operators.joins.HOT_KEY_SAMPLE": 0.5,
    "operators.joins.ROWS_PER_SALT": 20,
}


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def limits(request, monkeypatch):
    """Run each test with the default limits, then with limits that force chunking, tiling and salting on small tables."""
    if request.param == "tiny_limits":
        for name, value in TINY_LIMITS.items():
            monkeypatch.setattr(f"kinfold.{name}", value)


@pytest.fixture(scope="session")
def sample_texts(sample):
    return dict(
        zip(
            *pq.read_table(f"{sample.folder}/documents.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def library_encoder():
    """Return a factory that loads a tokenizer file as a full-text encoder backed by its native library."""

    def load_encoder(filename):
        path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            return lambda text: model.encode(text or "")
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder

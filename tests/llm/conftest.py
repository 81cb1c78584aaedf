import pytest

# All texts in these tests are made up for them.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (id, text) rows, with an extra column whose name some operators also use."""

    def build(rows, source=lambda i: "a", lang=lambda i: None):
        return spark.createDataFrame([(i, t, lang(i), source(i), len(t or ""), "x") for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def tokenizer(tmp_path_factory):
    """A byte-level tokenizer with a few merges, made for the test."""
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("Ġ", "w"), ("t", "h"), ("th", "e"), ("1", "2")]
    vocab = {t: k for k, t in enumerate([*letters, *(a + b for a, b in merges)])}
    made = Tokenizer(models.BPE(vocab, merges))
    made.pre_tokenizer, made.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    made.add_special_tokens(["<|end|>"])
    path = str(tmp_path_factory.mktemp("tokenizer") / "byte_bpe_50k.json")
    made.save(path)
    return path

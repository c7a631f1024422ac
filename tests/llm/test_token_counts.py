import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm.token_counts import TokenCounter, token_counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as file:
        return TokenCounter(file.read(), remembered=50)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(list("ab Zé'stdm1٣\n\t .,ñÜß日ख़<|>𝔘\u00a0\u2003\U00030000")) | st.characters(exclude_categories=["Cs"])) | st.just("a<|endoftext|> b<|endoftext|>"))
def test_counts_equal_the_library(counter, text):
    assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False))


def test_settled_characters_split_alike(counter):
    from lakeloom.llm.token_counts import SETTLED, SPLIT

    settled = [c for c in map(chr, range(0x10000)) if not 0xD800 <= ord(c) < 0xE000 and SETTLED.fullmatch(c)]
    for i in range(0, len(settled), 2000):
        text = "\n".join(f"a{c}1{c}!{c}a" for c in settled[i : i + 2000])
        assert SPLIT.findall(text) == [text[a:b] for _, (a, b) in counter.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def test_column(spark):
    texts = [None, "", "hello world", "word " * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(token_counter(spark, PATH)("text")).collect()
    assert [r[0] for r in rows] == [0, 0, 2, 100_001]

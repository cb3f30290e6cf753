"""Encoding looks words up one by one and never goes through all words met so far."""

from clicklens.llm.common import Memo, tokenizer_file
from clicklens.llm.token_files import TOKENIZER, WordTokenizer


class Unlisted(Memo):
    def keys(self):
        raise AssertionError("went through the whole memo")


def test_known_words_are_looked_up_one_by_one():
    tokenizer = WordTokenizer(tokenizer_file(TOKENIZER))
    tokenizer.words = Unlisted(tokenizer.words.compute)
    texts = ["some words, some more", "some words again\nand more", ""]
    ids = [tokenizer.packed(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    assert tokenizer.encode(texts) == ids and tokenizer.encode(texts) == ids

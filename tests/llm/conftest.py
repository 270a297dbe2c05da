"""Small corpora that the tests build. All texts are made up for the tests."""

import random

import pytest

ODD_TEXTS = [None, "", "   \n\t ", "one", "ONE one  One", "two\x0bwords", "# $ % | < >",
             "été à la  mode\n\nñandú", "\xa0wide　spaces\x85 here", "😀 emoji 😀", "a" * 5000,
             "<|endoftext|> is text", "same line\nsame line\n\nsame line", "it's  they'll\r\n don't "]


def make_texts(n: int, seed: int = 1, words: int = 400) -> list:
    """Random texts with exact and near copies among them, then odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9)))
                  for _ in range(words)]
    texts: list = []
    for i in range(n):
        if i % 5 == 4:
            copy = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choice(vocabulary).title() if rng.random() < 0.1
                                  else rng.choice(vocabulary) for _ in range(rng.randint(5, 160))))
    return texts + ODD_TEXTS


@pytest.fixture(scope="session")
def make_docs(spark):
    """A DataFrame of documents from texts; ids count up unless given. It has
    extra columns, some with names that operators use themselves."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", "s", 7, "extra", 1) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                           "n_chars long, word string, fp int")
    return make


@pytest.fixture(scope="session")
def corpus(make_docs):
    texts = make_texts(150)
    return texts, make_docs(texts)

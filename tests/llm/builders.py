"""Small document tables for the tests; all texts are made up."""

import os

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "one  two\n\nthree\tfour ",
    " leading and trailing ",
    "It's the RIVER's edge, we'll see 12345 things!!! <|endoftext|> x",
    "déjà vu, naïve Ärger; ﬁne print wide ▁ mark ▁▁x",
    "日本語のテキスト と emoji 👩‍👩‍👧 ok\r\nnext\x00line\x1cend",
    "x" * 5000,
    "word " * 3000,
    "one two three four five six seven",
    "one two three four five six seven",
]


def docs(spark, texts=ODD_TEXTS, first_id=0):
    rows = [(first_id + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

"""Small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa

from tests.support import read_rows

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "id_key row size words kept score start count group draw host shard position".split()

_SYLLABLES = "ba ce di fo gu ha ji ko lu ma né pi ro su ta vü".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"
    lang: str | None = "en"


def generate_text(seed, n_words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{len(positions)}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"\S+", text, re.ASCII)


def load_sample_docs(data_dir):
    return [Doc(*map(row.get, Doc._fields)) for row in read_rows(data_dir, "documents")]


def make_edge_case_docs():
    """Return documents covering nulls in each column, empty and long text, and duplicate rows and IDs."""
    return [
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\n\r\x0b\x0c"),
        Doc(9004, "one"),
        Doc(9005, generate_text("no source", 40), source=None),
        Doc(9006, generate_text("no language", 40), lang=None),
        Doc(None, generate_text("no id", 40)),
        Doc(None, generate_text("no id either", 40)),
        Doc(None, None, None, None),
        *[Doc(9007, generate_text("repeated", 40))] * 3,
        Doc(9008, generate_text("shared id", 40)),
        Doc(9008, generate_text("same id again", 40)),
        Doc(9009, generate_text("long", 30_000)),
        Doc(-5, "🙂 emoji and wide spaces, \x00 NUL and ÉÀ capitals 123"),
    ]


def make_df_with_conflicting_columns(spark, columns):
    """Build a DataFrame from the given Arrow columns plus ``CONFLICTING_COLUMNS``."""
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array(["extra"] * n_rows, pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def make_documents_df(spark, docs):
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([getattr(doc, name) for doc in docs], types[name])
        for name in types
    }
    text_lengths = [None if doc.text is None else len(doc.text) for doc in docs]
    return make_df_with_conflicting_columns(
        spark, columns | {"n_chars": pa.array(text_lengths, pa.int64())}
    )


def make_benchmark_table(items):
    ids, texts = zip(*items) if items else ((), ())
    return pa.table(
        {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )

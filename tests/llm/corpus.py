"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from nightrate.session import records_to_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at nd ing ly st wh".split(),
    "de": "sch ein ung keit ch ver zu pf tz ü ö ß".split(),
    "ru": "ст но то на ен ов ни ра во ко жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "Two  Words",
    "\n\nleading and trailing \n ",
    "it's we'll THEY'RE ' s  'll",
    "no\u00a0break\u00a0 and\u2003 em\u3000\nspace\x85 next\x1c file\x1f unit",
    "İSTANBUL Éclair STRASSE straße \u212a",
    "e\u0301 combined, 🌿🌿 emoji, 安静的房间, Привет, مرحبا",
    "before <|endoftext|> after<|endoftext|><|endoftext|>\n<s> </s> <unk> ▁",
    "nul\x00inside \ufffd 12345 3.14 #*$%&|<>",
    "x" * 5000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row id key digest rank winner counts vector group distance kept score labels spans ids "
    "length slice fingerprint label _salt _place n_words lang_pred pieces offset draw grade"
).split()


def generate_text(seed: int, n_words: int = 150, lang: str = "en") -> str:
    """Generate sentences of synthetic words with random line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_document(doc_id, text, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_docs_df(spark, rows, n_partitions: int = 3):
    return records_to_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(docs):
    """Add extra columns whose names collide with operator columns or require quoting."""
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def write_corpus(corpus_dir: Path, documents, labels=()) -> str:
    long_type, string_type = pa.int64(), pa.string()
    document_fields = dict(
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
    )
    tables = {
        "documents": (documents, document_fields),
        "labels": (
            labels,
            dict(doc_id=long_type, quality=pa.int32(), toxic=pa.int32()),
        ),
    }
    corpus_dir.mkdir(exist_ok=True)
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(list(rows), pa.schema(fields))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts(data_dir: str) -> dict[int, str]:
    """Return texts keyed by document ID, replacing nulls with empty strings."""
    return {row["doc_id"]: row["text"] or "" for row in read_rows(data_dir)}


def index_by_id(df) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id

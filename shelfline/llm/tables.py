"""Schemas of the tables in a corpus folder."""

from shelfline.schema import Field, Table

DOCUMENTS = Table(
    "documents",
    (
        Field("doc_id", "bigint", required=True),
        *map(Field, ("text", "lang", "source")),
        Field("n_chars", "bigint"),
    ),
)
EMBEDDINGS = Table(
    "embeddings",
    (Field("vec_id", "bigint", required=True), Field("embedding", "array<float>")),
)
PAGES = Table(
    "pages", (Field("page_id", "bigint", required=True), Field("url"), Field("html"))
)

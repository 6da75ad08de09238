"""Input table schemas for the corpus jobs."""

from tabwright.sources.tables import Table

DOCUMENTS = Table(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
PAGES = Table("pages", "page_id long, url string, html string")
BENCHMARK = Table("benchmark", "item_id long, text string")
LABELS = Table("labels", "doc_id long, quality int, toxic int")
CONVERSATIONS = Table(
    "conversations", "conv_id long, turn long, role string, text string"
)

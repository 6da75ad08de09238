"""Web archives (WARC 1.1) whose records are compressed individually with a shared dictionary."""

from tabwright.llm.warc.reader import read_archives, read_pages
from tabwright.llm.warc.writer import write_archives

__all__ = ["read_archives", "read_pages", "write_archives"]

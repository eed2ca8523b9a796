"""Write web pages to WARC archives and read them back."""

from statloom.llm.warc.archive import Layout, read_manifest, read_warc, write_warc
from statloom.llm.warc.records import DamagedArchiveError

__all__ = ["DamagedArchiveError", "Layout", "read_manifest", "read_warc", "write_warc"]

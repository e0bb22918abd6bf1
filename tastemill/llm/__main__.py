from tastemill import cli
from tastemill.llm import queries

cli.main(offered=cli.discover_jobs([queries]))

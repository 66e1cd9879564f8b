"""Run a corpus job: ``python -m adfunnel.llm JOB --data-dir DIR``."""

from adfunnel import cli
from adfunnel.llm.jobs import JOBS

COMMANDS = {job.__name__: job for job in JOBS}
OPTION_HELP = {
    "data_dir": "folder of the Parquet tables",
    "out_dir": "new folder for the token files",
    "tokenizer_dir": "folder of the vocabulary files; TOKENIZER_DIR if not given",
    "end_id": "the token that follows every document",
    "k": "the number of matches per query",
    "query_step": "ids that are divisible by this are the queries",
    "error_percent": "the edits that a match may have, in percent of the item's length",
    "max_examples": "the most labelled documents to learn from",
    "percent": "the Jaccard similarity, in percent, from which documents are near copies",
    "n_shards": "the number of shards",
    "seed": "fixes every random choice",
}

if __name__ == "__main__":
    cli.main(offered=COMMANDS, option_help=OPTION_HELP)

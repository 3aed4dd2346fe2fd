"""Command-line runner for the file jobs.

    python -m keytally keyword-count --text-index 10 [--delimiter ,] [--keywords a,b] INPUT OUTPUT
    python -m keytally dictionary-count --text-index 10 --dictionary TABLE INPUT OUTPUT
    python -m keytally word-count [--files N] INPUT OUTPUT
    python -m keytally csv-count [--text-index 10] INPUT OUTPUT   (quote-aware, tweet export header)

Run it with ``spark-submit`` on a cluster, or plain ``python`` for a local
session.  Arguments are checked before any data is read; an existing OUTPUT
fails the job.
"""

from __future__ import annotations

import argparse
import sys

from keytally import DEFAULT_KEYWORDS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m keytally")
    sub = p.add_subparsers(dest="job", required=True)
    kc = sub.add_parser("keyword-count", help="count lines whose text field mentions each keyword")
    kc.add_argument("--text-index", type=int, required=True, help="zero-based position of the text field")
    kc.add_argument("--delimiter", default=",", help="field delimiter, a regular expression")
    kc.add_argument("--keywords", default=",".join(DEFAULT_KEYWORDS), help="comma-separated keywords")
    dc = sub.add_parser("dictionary-count", help="keyword count with keywords from a Parquet dictionary")
    dc.add_argument("--text-index", type=int, required=True)
    dc.add_argument("--delimiter", default=",")
    dc.add_argument("--dictionary", required=True, help="Parquet table with keyword and active columns")
    wc = sub.add_parser("word-count", help="occurrences of each whitespace-separated token")
    wc.add_argument("--files", type=int, default=1, help="number of sorted part files to write")
    cc = sub.add_parser("csv-count", help="quote-aware keyword count over CSV tweet exports")
    cc.add_argument("--text-index", type=int, default=10)
    for s in (kc, dc, wc, cc):
        s.add_argument("input")
        s.add_argument("output")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from keytally.plans import line_jobs
    from keytally.session import build_session
    spark = build_session()
    if args.job == "keyword-count":
        line_jobs.run_keyword_count_job(spark, args.input, args.output, args.text_index, args.delimiter,
                                        [k for k in args.keywords.split(",")])
    elif args.job == "dictionary-count":
        dictionary = spark.read.parquet(args.dictionary)
        line_jobs.run_dictionary_keyword_count_job(spark, args.input, dictionary, args.output,
                                                   args.text_index, args.delimiter)
    elif args.job == "csv-count":
        from keytally.plans.exports import run_csv_keyword_count_job
        run_csv_keyword_count_job(spark, args.input, args.output, text_index=args.text_index)
    else:
        line_jobs.run_word_count_job(spark, args.input, args.output, args.files)
    return 0


if __name__ == "__main__":
    sys.exit(main())

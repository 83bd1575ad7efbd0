"""Command line: run the tracking job over landed post files.

    python -m postlytics TERMS MODE --posts DIR --store DIR --checkpoint DIR
        [--lang pt] [--window 30] [--slide 1] [--every SECONDS] [--run-for SECONDS]

Without ``--every`` the job processes the files available now and stops;
with it, the job starts a micro-batch every SECONDS and keeps running, for
``--run-for`` seconds if given.
"""

from __future__ import annotations

import argparse

from postlytics.session import build_session
from postlytics.sources.tables import read_posts
from postlytics.streaming.analysis import analysis_mode, run_analysis


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postlytics", description="Sliding-window analyses of tracked posts.")
    parser.add_argument("terms", help="keywords: commas separate alternatives, spaces join words")
    parser.add_argument("mode", help="HASHTAGS_MAIS_POPULARES, HASHTAGS_POR_HORA or USUARIOS_COM_MAIS_SEGUIDORES")
    parser.add_argument("--posts", required=True, help="folder where post files land")
    parser.add_argument("--format", default="parquet", help="format of the post files")
    parser.add_argument("--store", required=True, help="folder of the keyed result store")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    parser.add_argument("--lang", default="pt", help="language code the posts must carry exactly")
    parser.add_argument("--window", type=int, default=30, help="window length in seconds")
    parser.add_argument("--slide", type=int, default=1, help="window slide in seconds")
    parser.add_argument("--every", type=int, default=None, help="seconds between micro-batches")
    parser.add_argument("--run-for", type=float, default=None, help="seconds after which the job stops")
    args = parser.parse_args(argv)
    mode = analysis_mode(args.mode)
    spark = build_session("postlytics-tracking")

    def reader(streaming: bool):
        return read_posts(spark, args.posts, fmt=args.format, streaming=streaming)

    trigger = {"processingTime": f"{args.every} seconds"} if args.every else None
    result = run_analysis(
        spark, reader, args.terms, mode, args.store, args.checkpoint, args.window, args.slide, trigger, args.lang, args.run_for
    )
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()

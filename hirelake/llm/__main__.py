"""Lets ``python -m hirelake.llm`` and ``spark-submit`` start the corpus command line."""

from hirelake.llm.cli import main

main()

"""CLI entry point for ``python -m panelcast.llm`` and ``spark-submit``."""

from panelcast.llm.cli import main

if __name__ == "__main__":
    main()

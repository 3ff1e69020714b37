"""Entry point for ``python -m shelfcast.llm``. This file can also be run with ``spark-submit``."""

from shelfcast.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m shelfcast``. This file can also be passed to ``spark-submit``."""

from shelfcast.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m wakeline`` and ``spark-submit``."""

from wakeline.cli import main

if __name__ == "__main__":
    main()

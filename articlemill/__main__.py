"""Entry point for ``python -m articlemill`` and ``spark-submit``."""

from articlemill.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m skipcast`` and for ``spark-submit``."""

from skipcast.cli import main

if __name__ == "__main__":
    main()

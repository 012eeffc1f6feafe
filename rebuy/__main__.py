"""Entry point for ``python -m rebuy`` and ``spark-submit``."""

from rebuy.cli import main

if __name__ == "__main__":
    main()

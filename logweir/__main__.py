"""Entry point for ``python -m logweir``, also usable as the main file for ``spark-submit``."""

from logweir.cli import main

if __name__ == "__main__":
    main()

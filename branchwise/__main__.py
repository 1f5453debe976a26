"""Entry point for ``python -m branchwise`` and for ``spark-submit``."""

from branchwise.cli import main

if __name__ == "__main__":
    main()

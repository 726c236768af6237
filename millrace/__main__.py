"""Entry point for ``python -m millrace``."""

from millrace.cli import main

if __name__ == "__main__":
    main()

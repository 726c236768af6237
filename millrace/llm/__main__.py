"""Entry point for ``python -m millrace.llm``."""

from millrace.llm.commands import main

if __name__ == "__main__":
    main()

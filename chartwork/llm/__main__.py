"""Makes ``python -m chartwork.llm`` run the corpus commands."""

from chartwork.llm.cli import main

if __name__ == "__main__":
    main()

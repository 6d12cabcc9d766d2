"""Entry point for ``python -m swipesieve.llm`` and spark-submit."""

from swipesieve.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for the corpus commands: ``python -m namebridge.llm``."""

from namebridge.llm.cli import main

if __name__ == "__main__":
    main()

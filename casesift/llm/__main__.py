from casesift.llm.cli import main

main()

from casesift.cli import main

main()

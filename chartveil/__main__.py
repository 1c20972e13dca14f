from chartveil.cli import main

main()

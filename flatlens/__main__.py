from flatlens.cli import main

main()

from riskfusion.llm.cli import main

main()

"""DataFrame-to-DataFrame transforms: current lines, claim folds, the
rule-table classifier, layouts, labels and result unpacking."""

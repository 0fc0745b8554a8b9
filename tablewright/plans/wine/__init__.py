"""Classification of wine samples into three classes from laboratory measurements."""

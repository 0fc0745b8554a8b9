"""Jobs for saved web pages that publish smoking rates in a chart or in text lists."""

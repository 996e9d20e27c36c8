"""Graph machine learning: link prediction, spam scoring, embeddings, structural roles and user preferences."""

SELECT * FROM labelled

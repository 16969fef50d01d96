"""Given names by gender and script; ordinary words that are rarely names (Will, May, Art) are left out."""

GIVEN_NAMES = {
    "female latin": tuple("""
        Abigail Ada Adele Adriana Agatha Agnes Aisha Alejandra Alexandra Alice Alicia Alina Alison Amanda Amelia Amy Ana Andrea Angela
        Angelika Anita Anja Anke Ann Anna Anne Annette Antonia Ashley Astrid Audrey Aurora Ava Barbara Beate Beatrice Beatriz Bernadette Bertha
        Beth Betty Beverly Birgit Brenda Brigitte Camila Camille Carla Carmen Carol Caroline Catalina Catherine Cecilia Chantal Charlotte
        Cheryl Chiara Chloe Christina Christine Cindy Claire Clara Claudia Colette Concepción Cristina Cynthia Daniela Danielle Deborah Debra
        Denise Diana Diane Dolores Donna Doris Dorothy Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Élise Elizabeth Elke Ella Ellen
        Élodie Elsa Emily Emma Erika Esperanza Esther Eva Evelyn Fatima Fiona Florence Frances Francesca Françoise Frieda Gabriela Gabrielle
        Geneviève Gertrud Gisela Giulia Gloria Greta Guadalupe Hannah Hanna Heather Heidi Heike Helen Helena Hélène Helga Henrietta Hildegard
        Ida Ilse Ines Inés Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jean Jennifer Jessica Joan Joanna
        Johanna Josephine Joyce Juana Judith Judy Julia Julie Juliette Karen Karin Katharina Katherine Kathleen Kathryn Katja Kelly
        Kimberly Kirsten Laura Lauren Laurence Lena Leonie Leticia Lina Linda Lisa Lois Lola Lori Louise Lucía Lucie Lucy Luisa Madeleine
        Madison Manon Manuela Marcela Margaret Margarita Margarethe Margot Maria María Marie Marilyn Marina Marion Marlene Marta Martha
        Martina Martine Mary Mathilde Megan Melanie Melissa Mercedes Mia Michelle Miriam Monica Monika Monique Nadia Nancy Natalia Natalie
        Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Pauline Petra Phyllis Pilar Priya Rachel Raquel Rebecca Regina Renate
        Renée Rita Roberta Rocío Rosa Rosemary Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Sharon Sheila Shirley Silvia Simone
        Sofia Sofía Sonia Sophia Sophie Stefanie Stephanie Susan Susana Susanne Suzanne Sylvia Sylvie Tamara Tanja Tara Teresa Theresa
        Tiffany Tina Ulrike Ursula Ute Valentina Valeria Valérie Vanessa Vera Verónica Veronica Véronique Victoria Virginia Virginie Vivian
        Wendy Ximena Yolanda Yvonne Zoe""".split()),
    "male latin": tuple("""
        Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfonso Alfred Ali Álvaro André Andreas
        Andrés Andrew Ángel Anthony Antoine Anton Antonio Armando Arnold Arthur Arturo Austin Axel Benjamin Benjamín Benoît Bernard Bernd Bernhard
        Bill Björn Bob Brandon Brian Bruce Bruno Bryan Carl Carlos Charles Chris Christian Christoph Christophe Christopher Claude Colin Craig
        Cristian Damien Daniel David Dennis Didier Diego Dieter Dietmar Dirk Dominik Donald Douglas Dylan Edgar Eduardo Edward Edwin Emilio
        Emmanuel Enrique Eric Erich Ernesto Ernst Esteban Ethan Étienne Eugene Fabian Fabien Felipe Felix Fernando Florian Francesco Francis
        Francisco Franck François Frank Franz Fred Frederick Frédéric Friedrich Fritz Gabriel Gary Gaston Geoffrey Georg George Georges Gerald
        Gerard Gérard Gerhard Gilbert Gilles Giovanni Giuseppe Gonzalo Gordon Greg Gregory Guido Guillaume Guillermo Günter Günther Gustavo
        Hans Harald Harold Harry Hector Héctor Heinrich Heinz Helmut Henri Henry Herbert Hermann Horst Howard Hugo Ian Ignacio Isaac Iván
        Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Jim Joachim Joaquín Joe Joel Johann
        Johannes John Johnny Jonas Jonathan Jordan Jorge José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Karl Keith Kenneth
        Kevin Klaus Kurt Kyle Lars Laurent Lawrence Leo Leon Leonardo Leonard Liam Logan Lorenzo Louis Luc Lucas Ludwig Luigi Luis Lukas Luke
        Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Mateo Mathieu Matteo Matthew Matthias Matthieu Maurice Max
        Maximilian Michael Michel Miguel Mike Mohamed Mohammed Moritz Nathan Nathaniel Nicholas Nicolas Nicolás Niklas Noah Norbert Olaf Oliver
        Olivier Oscar Óscar Otto Pablo Pascal Patrice Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Raimund Rainer Ralf Ralph
        Ramón Randy Raúl Raymond René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Roman Ronald Roy Rudolf Russell Ryan Salvador Sam
        Samuel Santiago Scott Sean Sebastian Sebastián Sébastien Sergio Simon Stefan Stefano Stephan Stéphane Stephen Steven Sven Terry
        Théo Theodor Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Torsten Tyler Ulrich Uwe Vicente Víctor Victor Vincent Volker
        Walter Wayne Werner Wilhelm William Wolfgang Xavier Yann Yves Zachary""".split()),
    "female cyrillic": tuple("""
        Александра Алина Алиса Алла Анастасия Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина
        Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия
        Наталья Нина Оксана Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""".split()),
    "male cyrillic": tuple("""
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав
        Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей
        Михаил Никита Николай Олег Павел Пётр Роман Семён Сергей Станислав Степан Тимофей Фёдор Юрий Ярослав""".split()),
    "female greek": tuple("""
        Αγγελική Αικατερίνη Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κωνσταντίνα Μαρία Παναγιώτα Σοφία
        Χριστίνα""".split()),
    "male greek": tuple("""
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνιος Βασίλειος Γεώργιος Γιάννης Γιώργος Δημήτριος Δημήτρης Ευάγγελος Ιωάννης Κωνσταντίνος Κώστας
        Μιχαήλ Νικόλαος Νίκος Παναγιώτης Σπυρίδων Χρήστος""".split()),
}
